"""Tests that each pipeline stage removes exactly the documents it should reject. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm.documents import checkpoint_stage
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_random_texts,
)

SYLLABLES = {
    "en": ["the", "ing", "wh", "ly", " "],
    "de": ["sch", "ung", "ä", "keit", " "],
}
CLEAN_DOCS = [
    (text, lang)
    for lang, syllables in SYLLABLES.items()
    for text in make_random_texts(syllables, 20, 2000)
    if len(text) > 1500
]
BENCHMARK_ITEM = " ".join(f"item{i}" for i in range(12))
REJECTED_DOCS_BY_STAGE = {
    "language_id": [("12345 !!!", "en"), (None, None)],
    "exact_dedup": [(CLEAN_DOCS[0][0].replace(" ", ""), "en"), CLEAN_DOCS[1]],
    "jaccard_join": [(CLEAN_DOCS[2][0] + " thely", None)],
    "decontamination": [
        (CLEAN_DOCS[3][0].replace("the", "lythe") + " " + BENCHMARK_ITEM.upper(), "en")
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_rows = [
        (*row, source)
        for source, rows in ({"clean": CLEAN_DOCS} | REJECTED_DOCS_BY_STAGE).items()
        for row in rows
    ]
    rows = [
        dict(zip(("doc_id", "text", "lang", "source"), (doc_id, *row)))
        for doc_id, row in enumerate(labelled_rows)
    ]
    pq.write_table(pa.Table.from_pylist(rows), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_filter_stage_removes_only_its_target_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = [row for row in docs.collect() if row.source != name]
        docs = checkpoint_stage(stage(spark, docs, data_dir), name)
        assert_same_rows(docs, expected)


def test_full_pipeline_tokenizes_clean_documents(spark, data_dir, expected_ids):
    expected = [
        (doc_id, token_ids := expected_ids(text), len(token_ids), True)
        for doc_id, (text, _) in enumerate(CLEAN_DOCS)
    ]
    assert_same_rows(corpus_pipeline.run(spark, data_dir), expected)


@pytest.mark.parametrize("place, rows_left", list(enumerate([6, 6, 9, 10, 10])))
def test_stage_handles_edge_case_rows_clashing_columns_and_empty_input(
    spark, data_dir, place, rows_left
):
    _, stage = corpus_pipeline.STAGES[place]
    docs = make_documents_with_clashing_columns(
        spark, EDGE_CASE_ROWS, "lang", "score", "kept", "n_hit", "token_ids"
    )
    rows = stage(spark, docs, data_dir).collect()
    assert len(rows) == rows_left
    assert stage(spark, docs.limit(0), data_dir).collect() == []
    if stage is not corpus_pipeline.tokenize:
        assert list(rows[0].asDict()) == docs.columns
        assert_clashing_columns_unchanged(rows)
