"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shoptrail.llm import jaccard_join, queries
from shoptrail.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_documents,
)


def brute_force_groups(rows, similarity):
    def get_shingles(text):
        words = text.encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups, threshold = {doc_id: {doc_id} for doc_id in shingle_sets}, Fraction(
        str(similarity.threshold)
    )
    for a, b in combinations(shingle_sets, 2):
        if (
            shingle_sets[a]
            and b not in groups[a]
            and len(shingle_sets[a] & shingle_sets[b])
            >= threshold * len(shingle_sets[a] | shingle_sets[b])
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    ]


def get_near_duplicate_groups(spark, rows, similarity):
    return near_duplicate_groups(make_documents(spark, rows), similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def make_near_duplicate_texts(count, vocab_size, max_words, seed):
    """Generate texts by applying a few random edits to earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocab_size)]
    texts = [
        rng.choices(words, k=rng.randint(0, max_words)) for _ in range(count // 10)
    ]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(6)):
            position = rng.randint(0, len(text))
            text[position : position + rng.randrange(2)] = rng.choices(
                words, k=rng.randrange(2)
            )
        texts.append(text)
    return list(enumerate(" ".join(text) for text in rng.sample(texts, count)))


@pytest.mark.parametrize(
    "similarity, vocabulary, length",
    [(SimilarityConfig(), 500, 150), (SimilarityConfig(1, 0.8, orders=2), 18, 25)],
)
def test_groups_match_brute_force(spark, similarity, vocabulary, length):
    rows = make_near_duplicate_texts(500, vocabulary, length, seed=1)
    assert_same_rows(
        get_near_duplicate_groups(spark, rows, similarity),
        brute_force_groups(rows, similarity),
    )


def test_sample_matches_reference(spark, medium_data, by_definition):
    assert_same_rows(
        queries.similar_documents(spark, medium_data),
        by_definition("similar_documents"),
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    texts = [
        make_text("a", 20),
        make_text("A", 17),
        make_text("b", 19),
        make_text("b", 16),
        "x É",
        "X\tÉ",
        "x é",
        "É x",
        "",
        "",
    ]
    groups = get_near_duplicate_groups(
        spark, list(enumerate(texts)), SimilarityConfig(4, 0.85)
    )
    assert [row.component_id for row in sorted(groups.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_candidates = jaccard_join._candidates

    def spy_candidates(members):
        candidate_counts.append(original_candidates(members).count())
        return original_candidates(members)

    monkeypatch.setattr(jaccard_join, "_candidates", spy_candidates)
    base_words = [f"w{i}" for i in range(200)]
    rows = [
        (n, " ".join([*base_words[: n % 200], f"own{n}", *base_words[n % 200 + 1 :]]))
        for n in range(3000)
    ]
    assert {
        row.component_id
        for row in get_near_duplicate_groups(spark, rows, SimilarityConfig()).collect()
    } == {0}
    assert sum(candidate_counts) < 5 * len(rows)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    near_duplicate = (9, EDGE_CASE_ROWS[-2][1].replace("wörd7", "word7"))
    deduplicated_rows = drop_near_duplicates(
        make_documents_with_clashing_columns(
            spark, [*EDGE_CASE_ROWS, near_duplicate], "is_first"
        )
    ).collect()
    assert_same_rows([row[:2] for row in deduplicated_rows], set(EDGE_CASE_ROWS))
    assert_clashing_columns_unchanged(deduplicated_rows)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
