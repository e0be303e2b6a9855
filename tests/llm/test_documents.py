"""Tests for filtering document rows by keep/drop decisions."""

from pyspark.sql.functions import expr

from shoptrail.llm.documents import (
    document_key,
    filter_kept_documents,
    checkpoint_stage,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, get_query_plan


def keep_documents_where(docs, condition):
    decisions = docs.select(
        document_key("doc_id", "text"), expr(condition).alias("kept")
    )
    return filter_kept_documents(docs, decisions, "doc_id", "text")


def get_executed_plan(df, capsys):
    df.collect()
    return get_query_plan(df, capsys).partition("== Initial Plan ==")[0]


def test_duplicate_document_is_kept_once_if_any_of_its_rows_is_kept(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (2, "c"),
        (None, None),
        (None, None),
        (3, "d"),
        (4, "e"),
    ]
    docs = make_documents(
        spark, rows, source=["y", "x", "x", "x", "x", "y", "y", "y", "x"]
    )
    assert_same_rows(
        keep_documents_where(docs, "source = 'y'"),
        [(1, "a", "x"), (None, None, "y"), (3, "d", "y")],
    )


def test_unique_documents_use_shuffled_hash_join_without_sort_or_broadcast(
    spark, capsys
):
    docs = checkpoint_stage(
        make_documents(
            spark, [(doc_id, str(doc_id)) for doc_id in range(50)], source=["x"] * 50
        ),
        "input",
    )
    plan = get_executed_plan(keep_documents_where(docs, "doc_id > 9"), capsys)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan


def test_duplicate_documents_reuse_the_text_shuffle(spark, capsys):
    docs = checkpoint_stage(
        make_documents(
            spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c")], source=["x"] * 4
        ),
        "input",
    )
    plan = get_executed_plan(keep_documents_where(docs, "doc_id < 3"), capsys)
    assert sum("FileScan" in line and "text" in line for line in plan.splitlines()) == 1
