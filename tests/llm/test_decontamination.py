"""Tests for benchmark contamination detection, which ignores case and punctuation. All benchmark items are synthetic."""

import re

import pytest

from shoptrail.llm import queries
from shoptrail.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_documents,
    make_random_texts,
    get_query_plan,
)


def make_benchmark(spark, items, **options):
    return Benchmark(make_documents(spark, items), id_column="doc_id", **options)


def brute_force_contamination(text, items, window):
    def split_words(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", raw_text.encode().lower()
        )

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if width
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


def test_sample_matches_reference_with_single_scan_and_no_shuffle(
    spark, medium_data, by_definition, capsys
):
    result = queries.benchmark_overlap(spark, medium_data)
    plan = get_query_plan(result, capsys)
    assert plan.count("scan(") == 1 and "Exchange" not in plan
    assert_same_rows(result, by_definition("benchmark_overlap"))


@pytest.mark.parametrize("max_bytes", [1 << 20, 150])
def test_overlapping_windows_match_brute_force_for_any_benchmark_chunk_size(
    spark, max_bytes
):
    fragments = ["a ", "A_", "b, ", "ab\n", "é ", "É ", "1", " "]
    items = list(enumerate(make_random_texts(fragments, 30, 10, seed=1)))
    rows = list(enumerate(make_random_texts(fragments, 300, 40)))
    result = find_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, items, window=3, max_bytes=max_bytes),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 3)) for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_span_offsets_refer_to_original_text(spark):
    items = spark.createDataFrame(
        [("q1", "What is the capital?", "Old Town")],
        "item_id string, q string, a string",
    )
    text = "😀 Señor:  WHAT -- is\nthe   capital; they say old town!"
    row = find_contamination(
        make_documents(spark, [(1, text)]), Benchmark(items, text_columns=["q", "a"])
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT -- is\nthe   capital",
        "old town",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_handles_edge_case_rows_and_clashing_columns(spark):
    benchmark = make_benchmark(
        spark,
        [(1, None), (2, "?!"), (3, "old text"), (3, "old text"), (None, "wörd59999")],
    )
    docs = make_documents_with_clashing_columns(spark, EDGE_CASE_ROWS, "spans", "n_hit")
    rows = find_contamination(docs, benchmark).collect()
    hits = [(row.doc_id, row.n_hit, row.item_ids) for row in rows if row.n_hit]
    assert len(rows) == len(EDGE_CASE_ROWS) and sorted(hits) == [
        (4, 2, ["3"]),
        (4, 2, ["3"]),
        (5, 1, []),
    ]
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 3 and {
        row.spans for row in clean_rows
    } == {"spans"}
    assert_clashing_columns_unchanged(rows + clean_rows)


def test_handles_empty_input_and_empty_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_documents(spark, [(1, "a")]), make_benchmark(spark, [])
    ).collect() == [(1, "a")]
