"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from shoptrail.llm import queries
from shoptrail.llm.line_dedup import drop_duplicate_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_documents,
    make_random_texts,
    get_query_plan,
)


def is_within_edit_distance(left, right, max_edits):
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(rows, max_edits=1, min_chars=10):
    seen_by_length, results = {}, []
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            allowed_edits = max_edits if len(line) >= min_chars else 0
            lengths = range(
                max(len(line) - allowed_edits, min(min_chars, len(line))),
                len(line) + allowed_edits + 1,
            )
            if not line.strip() or not any(
                is_within_edit_distance(line, seen_line, allowed_edits)
                for n in lengths
                for seen_line in seen_by_length.get(n, ())
            ):
                kept_lines.append(line)
            if line.strip():
                seen_by_length.setdefault(len(line), set()).add(line)
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def make_edited_lines(originals, count, seed=0):
    """Generate lines by applying up to three random edits to randomly chosen originals."""
    rng, lines = random.Random(seed), []
    for line in rng.choices(originals, k=count):
        for _ in range(rng.randrange(4)):
            position = rng.choice(
                [0, len(line) // 2, len(line), rng.randint(0, len(line))]
            )
            line = (
                line[:position]
                + rng.choice(["", "a", "é", "😀"])
                + line[position + rng.randrange(2) :]
            )
        lines.append(line)
    return lines


@pytest.mark.parametrize(
    "max_edits, min_chars, longest", [(0, 1, 12), (1, 1, 600), (2, 4, 14)]
)
def test_removes_only_lines_within_edit_distance_of_an_earlier_line(
    spark, max_edits, min_chars, longest
):
    lines = make_edited_lines(
        make_random_texts("abé ", 25, longest) + make_random_texts("ab", 10, 6), 600
    )
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    result = drop_duplicate_lines(make_documents(spark, rows), max_edits, min_chars)
    assert_same_rows(result, brute_force_line_dedup(rows, max_edits, min_chars))


def test_sample_matches_brute_force_without_python_udfs(
    spark, medium_data, sample_rows, capsys
):
    result = queries.deduplicated_lines(spark, medium_data)
    assert "Python" not in get_query_plan(result, capsys)
    assert_same_rows(result, brute_force_line_dedup(sample_rows))


def test_handles_edge_case_rows_and_clashing_columns(spark):
    near_duplicate = EDGE_CASE_ROWS[-2][1].replace("wörd31234", "word31234")
    rows = drop_duplicate_lines(
        make_documents_with_clashing_columns(
            spark, [*EDGE_CASE_ROWS, (9, f"{near_duplicate}\n\nnew")], "n_lines"
        )
    ).collect()
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(*row[:2], row.n_lines, row.n_removed) for row in rows],
        [*expected, (9, "\nnew", 3, 1)],
    )
    assert_clashing_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(make_documents(spark, [])).collect() == []
