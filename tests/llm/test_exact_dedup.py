"""Tests for exact deduplication with the digest index across batches, reruns and compaction."""

from pathlib import Path

import pyarrow.parquet as pq

from shoptrail.llm import queries
from shoptrail.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_documents,
    get_query_plan,
)


def get_dedup_decisions(index, docs, batch_id):
    return index.admit(docs, batch_id).select("doc_id", "keep_id", "group_size", "kept")


def test_sample_matches_reference(spark, medium_data, by_definition):
    assert_same_rows(
        queries.exact_duplicates(spark, medium_data), by_definition("exact_duplicates")
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = make_documents(
        spark,
        [(1, "ab"), (None, "a\tb"), (3, "a b"), (2, "ab\n"), (4, "a b"), (5, "AB")],
    )
    duplicates = [
        (1, 2, 4, False),
        (None, 2, 4, False),
        (3, 2, 4, False),
        (2, 2, 4, True),
    ]
    assert_same_rows(
        get_dedup_decisions(DigestIndex(spark), docs, "one"),
        [*duplicates, (4, 4, 1, True), (5, 5, 1, True)],
    )


def test_index_persists_and_reruns_are_idempotent(spark, tmp_path):
    first_batch = make_documents(spark, [(5, "old"), (6, "other")])
    second_batch = make_documents(spark, [(1, "o l d"), (5, "old"), (2, "x")])
    DigestIndex(spark, str(tmp_path), buckets=3).admit(first_batch, "first")
    for _ in range(2):
        index = DigestIndex(spark, str(tmp_path))
        assert_same_rows(
            get_dedup_decisions(index, second_batch, "second"),
            [(1, 5, 2, False), (5, 5, 2, False), (2, 2, 1, True)],
        )
        assert (index.buckets, index.read().count()) == (3, 3)


def test_compaction_leaves_one_sorted_file_per_bucket(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    for start in (0, 50):
        index.admit(
            make_documents(
                spark, [(doc_id, str(doc_id)) for doc_id in range(start, start + 80)]
            ),
            str(start),
        )
    index.compact()
    files = DigestIndex(spark, str(tmp_path)).read().inputFiles()
    buckets = [
        pq.read_table(Path(file.removeprefix("file:")))["digest"].to_pylist()
        for file in files
    ]
    assert len(buckets) == 2 and sum(map(len, buckets)) == 130
    assert all(digests == sorted(digests) for digests in buckets)


def test_index_uses_bucketed_sort_merge_join_without_python_udfs(
    spark, small_data, capsys
):
    plan = get_query_plan(queries.exact_duplicates(spark, small_data), capsys)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and "Python" not in plan


def test_handles_edge_case_rows_and_clashing_columns(spark):
    deduplicated_rows = drop_exact_duplicates(
        make_documents_with_clashing_columns(spark, EDGE_CASE_ROWS, "kept"),
        DigestIndex(spark),
        "odd",
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated_rows],
        {row for row in EDGE_CASE_ROWS if row[1]},
    )
    assert_clashing_columns_unchanged(deduplicated_rows)


def test_handles_empty_input(spark):
    assert DigestIndex(spark).admit(make_documents(spark, []), "none").collect() == []
