"""Tests for PII span detection against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import re

from shoptrail.llm import queries
from shoptrail.llm.personal_data import detect_pii
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_documents,
    make_random_texts,
    get_query_plan,
)

CARD_NUMBER = "4111 1111 1111 1111"


def passes_luhn(match):
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", match))]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(spark, texts):
    return sorted(detect_pii(make_documents(spark, list(enumerate(texts)))).collect())


def test_base_spans_match_reference_on_dense_edge_case_text(spark):
    fragments = [
        *"..  -+@(😀é\n",
        "a",
        "x@y.z",
        "0",
        "1",
        "1.2",
        "255",
        "256",
        "0000000001",
        "+49 30",
        "123456",
        CARD_NUMBER,
    ]
    texts = make_random_texts(fragments, 4000, 20)
    detected_spans = [
        [span[:3] for span in row.spans if span.base] for row in findings(spark, texts)
    ]
    assert detected_spans == list(map(base_spans, texts))
    assert {span[0] for spans in detected_spans for span in spans} == set(BASE_RULES)


def test_sample_matches_reference_without_python_udfs_or_shuffle(
    spark, medium_data, sample_rows, capsys
):
    def summarize_spans(text):
        spans = base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in BASE_RULES)
        return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result = queries.personal_data_report(spark, medium_data)
    assert not re.search("Python|Exchange", get_query_plan(result, capsys))
    assert_same_rows(
        result.drop("spans"),
        [(doc_id, *summarize_spans(text)) for doc_id, text in sample_rows],
    )


def test_additional_spans_depend_on_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "pay DE88 3704 0044 0532 0130 00 now": None,
        f"{CARD_NUMBER} 12 27": "[CARD] 12 27",
        f"Order {CARD_NUMBER} 12 27": None,
        "4111 1111 1111 1112 12 27": None,
        "Tél: (030) 555-0100 1": "Tél: [PHONE]",
        "sum (030) 555-0100 1": None,
        "123-45-6789 is my SSN": "[SSN] is my SSN",
        "666-45-6789 is my SSN": None,
        "part 123-45-6789": None,
        "host 2001:db8:0:0:0:0:2:1": "host [IP]",
        "﻿😀 1.2.3.4@mail.example,﻿ é 10.0.0.1": "﻿😀 [EMAIL],﻿ é [IP]",
    }
    assert [row.masked_text for row in findings(spark, cases)] == [
        masked or text for text, masked in cases.items()
    ]


def test_context_adjusts_base_span_score_without_removing_the_span(spark):
    rows = findings(
        spark,
        [
            "server 10.0.0.1",
            "at 10.0.0.1",
            "version 10.0.0.1",
            "server" + " " * 50 + "10.0.0.1",
        ],
    )
    assert [[span.score for span in row.spans] for row in rows] == [
        [0.9],
        [0.6],
        [0.3],
        [0.6],
    ]


def test_handles_long_repeated_patterns_and_many_spans(spark):
    texts = [unit * 200_000 for unit in ("a", "1", "1 ", "A")] + [
        "x@y" + ".z" * 100_000,
        "é a@b.c" * 30_000,
    ]
    rows = findings(spark, texts)
    assert [len(row.spans) for row in rows] == [0, 0, 0, 0, 1, 30_000]
    assert rows[-1].masked_text == "é [EMAIL]" * 30_000


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = detect_pii(
        make_documents_with_clashing_columns(
            spark, EDGE_CASE_ROWS, "spans", "masked_text"
        )
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.masked_text, row.spans) for row in rows],
        [(*row, []) for row in EDGE_CASE_ROWS],
    )
    assert_clashing_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert findings(spark, []) == []
