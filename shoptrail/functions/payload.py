"""Strict parsing of the JSON payload in `event_data` using Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    rtrim,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shoptrail.schemas import MONEY

_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\s*\z"
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-\d][-+.\deE]*+|[^-"\d]++'
_JSON_NUMBER_PATTERN = r"\A(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([-+]?0*\d{1,18}))?\z"
# Spark parses numbers in plain decimal notation exactly up to 38 digits; all others become doubles.
_MAX_EXACT_DIGITS = 38
_PRECISION_LOSS_PATTERN = rf"\d[eE][-+\d]|[\d.]{{{_MAX_EXACT_DIGITS}}}"


def with_parsed_payload(events: DataFrame, only: Column | None = None) -> DataFrame:
    """Parse `event_data` into a `payload` column for `payload_as`; null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing text. To detect this, the payload is
    wrapped in an array with its checksum as the second element, which is only parsed in that position
    if there is no trailing text. Rows that do not satisfy `only` are not parsed.
    """
    json_text = col("event_data") if only is None else when(only, col("event_data"))
    checksum = xxhash64("event_data")
    wrapped = try_parse_json(
        concat(lit("["), json_text, lit(","), checksum.cast("string"), lit("]"))
    )
    checksum_matches = try_variant_get("payload", "$[1]", "bigint") == checksum
    return events.withColumn("payload", wrapped).withColumn(
        "payload", when(checksum_matches, col("payload"))
    )


def may_contain_key(key: str) -> Column:
    """Return a cheap prefilter that is false only if the payload cannot contain `key`, literal or Unicode-escaped."""
    return col("event_data").contains(key) | col("event_data").contains("\\u")


def payload_as(data_type: str, path: str = "") -> Column:
    """Cast the parsed payload, or the value at a path like '.items', to a SQL type; null if the cast fails."""
    return try_variant_get("payload", f"$[0]{path}", data_type)


def payload_field(key: str) -> Column:
    """Extract a top-level field as a string; null if missing, JSON null, or the payload is not a valid object."""
    return payload_as("string", f".{key}")


def has_invalid_payload() -> Column:
    return col("event_data").isNotNull() & col("payload").isNull()


def payload_revenue() -> Column:
    """Parse the quoted or unquoted revenue field to four decimal places; null if missing, malformed or too large."""
    raw_revenue = payload_field("revenue")
    return when(raw_revenue.rlike(_NUMBER_PATTERN), raw_revenue.try_cast(MONEY))


def _parse_with_rewritten_numbers(rewrite_fn: Callable[[Column], Column]) -> Column:
    """Parse the payload after applying `rewrite_fn` to the text of each numeric literal."""
    tokens = regexp_extract_all("event_data", lit(_JSON_TOKEN_PATTERN), 0)
    rewritten = transform(
        tokens,
        lambda token: when(
            token.rlike(_JSON_NUMBER_PATTERN), rewrite_fn(token)
        ).otherwise(token),
    )
    return try_parse_json(array_join(rewritten, ""))


def payload_identifier(key: str) -> Column:
    """Extract a field like `payload_field`, but preserve every digit of arbitrarily long integers."""
    long_int_pattern = rf"\d{{{_MAX_EXACT_DIGITS + 1}}}"
    quoted_payload = _parse_with_rewritten_numbers(
        lambda number: regexp_replace(number, rf"\A-?{long_int_pattern}\d*\z", '"$0"')
    )
    may_lose_precision = isnotnull("payload") & col("event_data").rlike(
        long_int_pattern
    )
    return when(
        may_lose_precision, try_variant_get(quoted_payload, f"$.{key}", "string")
    ).otherwise(payload_field(key))


def _normalize_number(number: Column) -> Column:
    """Convert a number to plain decimal notation if Spark can parse that exactly, else to a tagged scientific string."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _JSON_NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    zero = lit("0")
    significand = ltrim(concat(integer_part, fraction), lit("0"))
    digits = rtrim(significand, zero)
    power = (
        coalesce(exponent.try_cast("long"), lit(0))
        - length(fraction)
        + length(significand)
        - length(digits)
    )
    scientific = concat(sign, digits, lit("e"), power.cast("string"))
    zero_padded = lpad(digits, greatest(length(digits), 1 - power).cast("int"), zero)
    return (
        when(digits == "", zero)
        .when(
            greatest(length(digits) + greatest(power, lit(0)), -power)
            > _MAX_EXACT_DIGITS,
            _tag_number_string(scientific),
        )
        .when(power >= 0, concat(sign, digits, repeat(zero, power.cast("int"))))
        .otherwise(
            concat(
                sign,
                left(zero_padded, length(zero_padded) + power),
                lit("."),
                right(zero_padded, -power),
            )
        )
    )


def _tag_number_string(text: Column) -> Column:
    return concat(lit(r'"\u0000number '), text, lit('"'))


def canonical_payload() -> Column:
    """Serialize the payload as canonical JSON, independent of key order, whitespace and number formatting.

    Invalid payloads are returned unchanged.
    """
    may_lose_precision = isnotnull("payload") & col("event_data").rlike(
        _PRECISION_LOSS_PATTERN
    )
    value = when(
        may_lose_precision, _parse_with_rewritten_numbers(_normalize_number)
    ).otherwise(payload_as("variant"))
    return coalesce(to_json(value), "event_data")
