"""Tests for the recurrent network's gradients and its language identification accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.language_id import (
    predict_byte_languages,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from shoptrail.llm.recurrent import PADDING, ByteNetwork, train_network
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_documents,
    make_random_texts,
)

# Two synthetic languages share an alphabet, so only character order distinguishes them.
WORDS = {"up": ["abc ", "bcd ", "abcd "], "down": ["cba ", "dcb ", "dcba "]}
LABELLED_EXAMPLES = [
    (text, lang)
    for lang, words in WORDS.items()
    for text in make_random_texts(words, 60, 30)
]


def train_test_model(spark, examples, partitions=3):
    rows = [(1, text) for text, _ in examples]
    labels = pa.array([lang for _, lang in examples], pa.string())
    return train_language_model(
        make_documents(spark, rows, partitions, lang=labels), steps=50
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_test_model(spark, LABELLED_EXAMPLES)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(3, 2, rng)
    windows = np.array([[1, 2], [2, 0], [1, PADDING], [0, PADDING]])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows != PADDING]
        ).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_training_is_independent_of_floating_point_summation_order(monkeypatch):
    rng = np.random.default_rng(0)
    original_gradients = ByteNetwork.gradients
    examples = rng.integers(0, 256, (32, 200)), rng.integers(0, 3, 200)
    baseline = train_network(*examples, units=16, steps=200, seed=0)
    monkeypatch.setattr(
        ByteNetwork,
        "gradients",
        lambda network, windows, labels: original_gradients(
            network, windows[:, ::-1], labels[::-1]
        ),
    )
    reordered = train_network(*examples, units=16, steps=200, seed=0)
    assert baseline.recurrent.dtype == np.float32
    assert np.allclose(baseline.recurrent, reordered.recurrent, rtol=2e-7, atol=1e-9)


def test_classifies_held_out_documents_accurately(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }
    rows = queries.document_languages(spark, medium_data).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in true_labels],
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark, model):
    retrained = train_test_model(
        spark,
        [*LABELLED_EXAMPLES[::-1] * 2, ("abc", None), (None, "up"), ("123", "down")],
        partitions=5,
    )
    assert retrained.languages == ("down", "up")
    assert np.array_equal(retrained.network.recurrent, model.network.recurrent)


def test_every_byte_is_labelled_and_contributes_to_score(spark, model):
    docs = make_documents(spark, [(1, "abc " * 2000 + "cba " * 6000)])
    row = (
        identify_languages(docs, model)
        .withColumn("labels", predict_byte_languages(model, "text"))
        .first()
    )
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.03))
    assert np.mean(np.array(row.labels) == np.repeat([1, 0], [8000, 24000])) > 0.99


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    rows = identify_languages(
        make_documents_with_clashing_columns(
            spark, [*EDGE_CASE_ROWS, (7, "12 + 3")], "lang_pred", "score"
        ),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in WORDS and row.score >= 0.5
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert_clashing_columns_unchanged(rows)


def test_filters_out_mixed_language_and_non_alphabetic_texts(spark, model):
    rows = [(1, "abc " * 50), (2, "abc " * 200 + "cba " * 200), (3, "!?"), (4, None)]
    assert_same_rows(
        filter_by_language_score(make_documents(spark, rows), model, min_score=0.8),
        rows[:1],
    )


def test_untrained_model_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    untrained_model = train_test_model(spark, [])
    docs = make_documents(spark, [(1, "abc"), (2, "1")])
    assert_same_rows(
        identify_languages(docs, untrained_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_same_rows(filter_by_language_score(docs, untrained_model), [(1, "abc")])
    assert (
        identify_languages(make_documents(spark, []), untrained_model).collect() == []
    )
