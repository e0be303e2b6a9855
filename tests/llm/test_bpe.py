"""Tests that BPE encoding matches tiktoken and that decoding restores the input."""

import hashlib
import struct

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from shoptrail.llm import queries
from shoptrail.llm.batches import flatten_bytes, unflatten_bytes
from shoptrail.llm.bpe import (
    BUCKET_WIDTHS,
    BytePairTokenizer,
    decode_documents,
    encode_documents,
)
from shoptrail.llm.pre_tokens import (
    LETTER,
    NUMBER,
    SPACE,
    SPLIT_PATTERN,
    pre_token_offsets,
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

TEXT_FRAGMENTS = [
    *"''  \n\t\x1c\x85 　stmdSé中😀1²!-́",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
]


def test_pre_tokens_match_split_pattern(tokenizer):
    texts = make_random_texts(TEXT_FRAGMENTS, 20_000, 12)
    data, offsets = flatten_bytes(pa.array(texts))
    pre_tokens = unflatten_bytes(
        data, pre_token_offsets(data, offsets, tokenizer.kinds)
    ).to_pylist()
    assert pre_tokens == [
        pre_token.encode()
        for text in texts
        for pre_token in regex.findall(SPLIT_PATTERN, text)
    ]


def test_encoding_matches_tiktoken_on_edge_cases_and_bucket_boundaries(
    tokenizer, expected_ids
):
    lengths = [width + extra for width in BUCKET_WIDTHS for extra in (0, 1)] + [9000]
    repetitive_texts = [
        (unit * length)[:length]
        for unit in ("a", "ab", " ", "=", "0", "erthe")
        for length in lengths
    ]
    texts = (
        repetitive_texts
        + make_random_texts(TEXT_FRAGMENTS, 3000, 40)
        + make_random_texts("etaoin", 30, 3000)
    )
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_character_classes_match_tiktoken_for_every_code_point(tokenizer):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matcher = tiktoken.Encoding(
            "matches", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(characters)).decode()
        assert not set(map(ord, matched)) ^ set(
            np.flatnonzero(tokenizer.kinds == char_class).tolist()
        )


def test_merges_leftmost_pair_first_on_ties():
    small_tokenizer = BytePairTokenizer(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 300}
    )
    assert small_tokenizer.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist() == [
        [256, 97],
        [300],
        list(b"xyzx"),
    ]


def test_round_trips_invalid_utf8_and_skips_unknown_ids(tokenizer):
    # Intentionally invalid UTF-8.
    invalid_utf8 = pa.array([b"a\xff\xc3 \xe2\x82", b"\x80"])
    assert tokenizer.decode(tokenizer.encode(invalid_utf8)) == invalid_utf8
    ids = pa.array(
        [None, [], [tokenizer.ranks[b"a"], None, -1, tokenizer.size, 10**6]],
        pa.list_(pa.int32()),
    )
    assert tokenizer.decode(ids).to_pylist() == [b"", b"", b"a"]


def test_sample_data_is_encoded_once_without_shuffle_and_matches_tiktoken(
    spark, medium_data, sample_rows, expected_ids, capsys
):
    def compute_expected_values(text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result_df = queries.byte_pair_round_trip(spark, medium_data)
    plan = get_query_plan(result_df, capsys)
    assert plan.count("encode(") == 1 and "Exchange" not in plan
    assert_same_rows(
        result_df,
        [(doc_id, *compute_expected_values(text)) for doc_id, text in sample_rows],
    )


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, tokenizer, expected_ids
):
    docs_df = make_documents_with_clashing_columns(
        spark, EDGE_CASE_ROWS, "token_ids", "n_tokens", "decoded"
    )
    rows = decode_documents(encode_documents(docs_df, tokenizer), tokenizer).collect()
    expected = [
        (doc_id, expected_ids(text), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.decoded) for row in rows], expected
    )
    assert_clashing_columns_unchanged(rows)


def test_handles_empty_input_and_null_or_empty_text(spark, tokenizer):
    assert encode_documents(make_documents(spark, []), tokenizer).collect() == []
    assert tokenizer.decode(tokenizer.encode(pa.array([None, ""]))).to_pylist() == [
        b"",
        b"",
    ]
