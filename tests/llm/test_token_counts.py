"""Tests for token counts against a reference Viterbi search over each full text and the SentencePiece library."""

import math
import struct

import pyarrow as pa
import pytest
import sentencepiece

from shoptrail.llm import queries
from shoptrail.llm.token_counts import COST_SCALE, Trie, UnigramModel, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_documents,
    make_random_texts,
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_file(
        queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def make_viterbi_search(model):
    max_piece_len = max(map(len, model.costs))

    def search(text):
        data = f" {text}".replace("▁", " ").encode() if text else b""
        best = [(0, 0)]
        for end in range(1, len(data) + 1):
            starts = (
                start
                for start in range(max(0, end - max_piece_len), end)
                if data[start:end] in model.costs
            )
            best.append(
                min(
                    (best[start][0] + model.costs[data[start:end]], best[start][1] + 1)
                    for start in starts
                )
            )
        return best[-1][1], -best[-1][0] / COST_SCALE

    return search


def field(field_number, value):
    """Encode a protobuf field whose value is a small integer, a float, or fewer than 128 bytes."""
    if isinstance(value, bytes):
        wire_type, data = 2, bytes([len(value)]) + value
    else:
        wire_type, data = (
            (5, struct.pack("<f", value))
            if isinstance(value, float)
            else (0, bytes([value]))
        )
    tag = field_number << 3 | wire_type
    return bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7]) + data


def make_unigram_model(scores):
    """Serialize piece scores as a SentencePiece unigram model with byte fallback and no normalisation."""
    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        ("<unk>", 0.0, unknown_type),
        *((f"<0x{value:02X}>", 0.0, byte_type) for value in range(256)),
    ]
    pieces += [(piece, score, normal_type) for piece, score in scores.items()]
    encoded_pieces = (
        field(1, field(1, piece.encode()) + field(2, score) + field(3, piece_type))
        for piece, score, piece_type in pieces
    )
    return (
        b"".join(encoded_pieces)
        + field(2, field(3, 1) + field(35, 1))
        + field(3, field(1, b"identity") + field(4, 0))
    )


def test_unigram_model_counts_match_sentencepiece(tmp_path, sample_rows):
    pretrained = sentencepiece.SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    normal_piece_ids = range(pretrained.piece_to_id("<0xFF>") + 1, len(pretrained))
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model(
            {
                pretrained.id_to_piece(piece_id): -math.log(piece_id)
                for piece_id in normal_piece_ids
            }
        )
    )
    texts = [line for _, text in sample_rows for line in text.splitlines()]
    texts += make_random_texts(
        [*"  \n.1é中😀𐌰", "the", "ing", "aaaa", "===="], 1500, 25
    )
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
        texts, num_threads=1
    )
    counts = UnigramModel.from_file(str(path)).count(pa.array(texts))
    assert counts.field("n_tokens").to_pylist() == list(map(len, expected))


def test_trie_stores_shared_prefixes_once():
    trie = Trie.of_sorted(pa.array([b"car", b"cart", b"cat", b"do"]))
    assert trie.edges.tobytes() == b"carttdo"
    assert (trie.depths.tolist(), trie.terminals.tolist()) == (
        [1, 2, 3, 4, 3, 1, 2],
        [2, 3, 4, 6],
    )


def test_selects_most_likely_segmentation_and_breaks_ties_by_fewest_tokens():
    small_model = UnigramModel({"▁": -1, "a": -1, "b": -1, "ab": -2, "ba": -3})
    counts = small_model.count(pa.array(["ab", "ba", "é"]))
    assert [tuple(row.values()) for row in counts.to_pylist()] == [
        (2, -3.0),
        (3, -3.0),
        (3, -27.0),
    ]


def test_edge_case_texts_match_reference_viterbi(model):
    texts = make_random_texts(
        [*"  \n▁.1é中😀", "the", "ing", "The", "aaaa", "====", "    "], 1500, 25
    )
    assert [
        tuple(row.values()) for row in model.count(pa.array(texts)).to_pylist()
    ] == list(map(make_viterbi_search(model), texts))


def test_sample_matches_reference_viterbi(spark, small_data, model):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    search = make_viterbi_search(model)
    assert_same_rows(
        queries.unigram_token_counts(spark, small_data),
        [(row.doc_id, *search(row.text)) for row in docs],
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    small_model = UnigramModel({"▁wörd": -1, "te": -2, "ext": -2, "12": -3, "aa": -1})
    input_rows = [*EDGE_CASE_ROWS, (7, "a" * 100_001)]
    search = make_viterbi_search(small_model)
    rows = count_tokens(
        make_documents_with_clashing_columns(
            spark, input_rows, "n_tokens", "log_probability"
        ),
        small_model,
    ).collect()
    expected = [(doc_id, *search(text)) for doc_id, text in input_rows]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.log_probability) for row in rows], expected
    )
    assert_clashing_columns_unchanged(rows)


def test_handles_empty_input_and_null_or_empty_text(spark, model):
    assert count_tokens(make_documents(spark, []), model).collect() == []
    assert model.count(pa.array([None, ""])).field("n_tokens").to_pylist() == [0, 0]
