"""Finding and masking personal data with built-in functions, row by row and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words just before and after
raise or lower their score. The patterns are possessive and start only where a run does, so that they take linear time
and no stack on any text.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    explode,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from shoptrail.llm.expressions import bind_once, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Words that announce a number which merely looks personal.
NEGATIVE_CONTEXT_WORDS = "build invoice isbn order sample serial sku tracking version"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return lit(True)


def is_card_number(match: Column) -> Column:
    """12 to 19 digits that pass the Luhn check."""

    def weighted(character: Column, place: Column) -> Column:
        value = character.cast("int") * (1 + place % 2)
        return when(value > 9, value - 9).otherwise(value)

    def passes(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), weighted), lit(0), operator.add
        )
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(match), passes)


def is_iban(match: Column) -> Column:
    """The mod-97 check: with its first four characters last and letters as 10 to 35, the number leaves 1."""

    def step(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    def passes(compact: Column) -> Column:
        rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
        return length(compact).between(15, 34) & (
            aggregate(split(rotated, ""), lit(0), step) == 1
        )

    return bind_once(replace(match, lit(" ")), passes)


def is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """No part is all zeros, and the area is one that is issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """One way to find a `kind` of data. A `base` span is reported whatever its score; others must earn theirs."""

    kind: str
    pattern: str
    validator: Callable[[Column], Column]
    score: float
    context_words: str
    base: bool = False


_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IPV4_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_IPV6_PATTERN = r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+){7}(?![\w:])"
_DIGIT_RUN_PATTERN = r"[0-9](?:[ -]?[0-9])++"
# This finds a card number next to other digits, such as its expiry date, which spoil the check of the whole run.
_GROUPED_CARD_PATTERN = (
    r"[2-6](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)"
)
_INTERNATIONAL_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_NATIONAL_PHONE_PATTERN = r"[(0-9](?<![\w+].)(?:[ ().-]{0,2}+[0-9])++"
_IBAN_PATTERN = (
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)
_SSN_PATTERN = r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"

_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = "call cell fax handy mobile móvil phone tel telefon telephone teléfono tél téléphone"
_IP_CONTEXT_WORDS = "address client host ip ipv4 ipv6 server"

RECOGNIZERS = (
    Recognizer(
        "email",
        _EMAIL_PATTERN,
        _always_valid,
        0.9,
        "contact correo courriel email kontakt mail mailto",
        base=True,
    ),
    Recognizer("ip", _IPV4_PATTERN, is_ip_address, 0.6, _IP_CONTEXT_WORDS, base=True),
    Recognizer(
        "card", _DIGIT_RUN_PATTERN, is_card_number, 0.7, _CARD_CONTEXT_WORDS, base=True
    ),
    Recognizer(
        "phone",
        _INTERNATIONAL_PHONE_PATTERN,
        is_phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer("ip", _IPV6_PATTERN, _always_valid, 0.4, _IP_CONTEXT_WORDS),
    Recognizer("card", _GROUPED_CARD_PATTERN, is_card_number, 0.5, _CARD_CONTEXT_WORDS),
    Recognizer(
        "phone", _NATIONAL_PHONE_PATTERN, is_phone_number, 0.3, _PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "iban",
        _IBAN_PATTERN,
        is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ssn", _SSN_PATTERN, is_social_security_number, 0.4, "security social ssn"
    ),
)


def _confidence_score(context: Column, recognizer: Recognizer) -> Column:
    def mentions(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words.split())})\b").cast("int")

    score = recognizer.score + CONTEXT_WEIGHT * (
        mentions(recognizer.context_words) - mentions(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Splitting by the pattern gives the gaps between its matches, and so their offsets and their context."""

    def span(match: Column, end: Column, before: Column, after: Column) -> Column:
        nearby = concat_ws(
            " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
        )
        fields = {
            "start": end - length(match),
            "rank": lit(rank),
            "added": lit(not recognizer.base),
            "end": end,
            "kind": lit(recognizer.kind),
            "score": bind_once(
                nearby, lambda context: _confidence_score(context, recognizer)
            ),
        }
        return when(
            recognizer.validator(match),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate(matches: Column, gaps: Column) -> Column:
        def ending_at(ends: Column) -> Column:
            return transform(
                matches, lambda match, at: span(match, ends[at], gaps[at], gaps[at + 1])
            )

        advances = transform(
            matches, lambda match, at: length(gaps[at]) + length(match)
        )
        return bind_once(prefix_scan(advances, operator.add), ending_at)

    def confirm(matches: Column) -> Column:
        spans = bind_once(
            split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(recognizer.pattern), 0), confirm)


def _running_max_ends(spans: Column) -> Column:
    """0, followed by the furthest end up to each span."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def find_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """The spans of personal data: `kind`, `start`, `end`, `score` and `base`, by start and then the order of the kinds.

    Offsets count code points from 0, and ends are exclusive. Each pattern's matches are taken leftmost and without
    overlap, and one that fails its validator is dropped. Base spans of different kinds may overlap. Any other span
    needs `min_score` and must not lie within an earlier one. Null counts as empty.
    """
    kinds = list(dict.fromkeys(recognizer.kind for recognizer in recognizers))
    text = coalesce(text, lit(""))
    found = concat(
        *(
            _find_validated_spans(text, each, kinds.index(each.kind))
            for each in recognizers
        )
    )
    credible = sort_array(
        F.filter(found, lambda span: ~span["added"] | (span["score"] >= min_score))
    )

    def uncovered(spans: Column) -> Column:
        def beyond(reach: Column) -> Column:
            return F.filter(
                spans, lambda span, at: ~span["added"] | (span["end"] > reach[at])
            )

        return bind_once(_running_max_ends(spans), beyond)

    def reported(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end", "score"))
        return struct(*fields, (~span["added"]).alias("base"))

    return transform(bind_once(credible, uncovered), reported)


def mask_pii(text: Column, spans: Column) -> Column:
    """The text with each of its `personal_spans` replaced by the kind, as in `[EMAIL]`. Overlaps share one mask."""

    # In UTF-32 a slice is found without walking the text from its start.
    def rebuild(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder swallows one leading byte order mark, so it is given one.
            marked = concat(
                lit(b"\x00\x00\xfe\xff"), substr(wide, 4 * start + 1, 4 * (end - start))
            )
            return decode(marked, "UTF-32")

        def replaced(span: Column, at: Column) -> Column:
            mask = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= reach[at],
                concat(between(reach[at], span["start"]), mask),
            )

        return concat(
            array_join(transform(spans, replaced), ""),
            between(array_max(reach), length(text)),
        )

    rebuilt = bind_once(
        encode(text, "UTF-32"),
        lambda wide: bind_once(
            _running_max_ends(spans), lambda reach: rebuild(wide, reach)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)


def detect_pii(
    docs: DataFrame, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Add the `personal_spans` of each whole text as `spans`, and the `masked_text`, replacing columns of those names.

    Null and empty texts have no spans and stay as they are. Repeated rows stay, and no other column is read.
    """
    text = col(text_column)
    # Behind a generator, the spans are computed once however often later expressions refer to them.
    found = docs.withColumn("spans", explode(array(find_pii_spans(text, min_score))))
    return found.withColumn("masked_text", mask_pii(text, col("spans")))
