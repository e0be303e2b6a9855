"""Removing lines that repeat an earlier line of the corpus, exactly or within a few edits.

A variant of a line has one character, or the gap between two, deleted, and remembers where. Lines that share a
variant are at most one edit apart, so each needs comparing only with the earliest of them and never with all.

The variants of one stretch of a line agree outside that stretch. So a stretch is first deleted whole, and only if
another line then looks the same is it subdivided, down to single characters. No matching variant is lost that way,
and most lines cost four keys instead of two per character. Everything is computed by built-in functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    sequence,
    sha2,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from shoptrail.llm.documents import document_key, checkpoint_stage
from shoptrail.llm.expressions import WHITE_SPACE, bind_once
from shoptrail.operators.keys import find_duplicate_candidates, join_lookup

SUBDIVISIONS = 16


def _is_blank(line: Column) -> Column:
    return ~line.rlike(f"[^{WHITE_SPACE}]")


def _deletion_stems(line: Column, max_edits: int) -> Column:
    """The line with up to `max_edits - 1` deletions made, each marked by a line break, which no line holds."""

    def one_more(stem: Column) -> Column:
        def deleted_at(place: Column) -> Column:
            head = concat(left(stem, place), lit("\n"))
            return array(
                concat(head, substr(stem, place + 1)),
                concat(head, substr(stem, place + 2)),
            )

        return array_append(
            flatten(transform(sequence(lit(0), F.length(stem)), deleted_at)), stem
        )

    stems = array(line)
    for _ in range(max_edits - 1):
        stems = array_distinct(flatten(transform(stems, one_more)))
    return stems


def _variant_sizes(stem: Column) -> Column:
    """The number of places in a variant: deleting a gap leaves one more than deleting a character."""
    return bind_once(F.length(stem), lambda length: array(length, length + 1))


def _hash_without_range(
    stem: Column, size: Column, start: Column, end: Column
) -> Column:
    """The hash of what is left when the places from `start` up to `end` are deleted."""
    return xxhash64(size, start, end, left(stem, start), right(stem, size - end))


def _half_hash_keys(line: Column, max_edits: int) -> Column:
    def of_stem(stem: Column) -> Column:
        def of_size(size: Column) -> Column:
            middle = shiftright(size, 1)
            return array(
                _hash_without_range(stem, size, lit(0), middle),
                _hash_without_range(stem, size, middle, size),
            )

        return flatten(transform(_variant_sizes(stem), of_size))

    return array_distinct(flatten(transform(_deletion_stems(line, max_edits), of_stem)))


def _first_line_occurrences(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """The earliest `place` of each distinct line, with the `keys` of its halves. No text is shuffled."""
    line = col("line")
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    keyed = lines.filter(~_is_blank(line)).select(
        substring(unhex(sha2(line, 256)), 1, 16).alias("digest"),
        struct("document", "number").alias("place"),
        when(
            lit(max_edits > 0) & (F.length(line) >= min_chars),
            _half_hash_keys(line, max_edits),
        ).alias("keys"),
    )
    return (
        keyed.groupBy("digest")
        .agg(F.min("place").alias("place"), any_value("keys").alias("keys"))
        .drop("digest")
    )


def _line_numbers_by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("place.document").agg(
        collect_set("place.number").alias("numbers")
    )


def _find_candidate_lines(
    texts: DataFrame, firsts: DataFrame, max_edits: int
) -> DataFrame:
    """The lines that share a half with another line, as a numbered row for each stem and size."""
    places = find_duplicate_candidates(
        firsts.select("place", explode("keys").alias("key")), ["key"]
    )
    holders = texts.join(_line_numbers_by_document(places), "document").dropDuplicates(
        ["document"]
    )

    def chosen(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda number: struct(number.alias("number"), lines[number].alias("line")),
        )

    return (
        holders.select("document", inline(bind_once(split("text", "\n"), chosen)))
        .select(struct("document", "number").alias("place"), "line")
        .withColumn("stem", explode(_deletion_stems(col("line"), max_edits)))
        .withColumn("size", explode(_variant_sizes(col("stem"))))
        .withColumn("suspect", monotonically_increasing_id())
    )


def _find_shared_variants(suspects: DataFrame) -> DataFrame:
    """Every variant that more than one suspect has: its `key`, the `suspect`, and the deleted place as `start`."""
    stems = suspects.select("suspect", "stem", "size")
    stretches = stems.select("*", lit(0).alias("start"), col("size").alias("end"))
    start, end = col("start"), col("end")
    variants = []
    while True:
        parts = (
            stretches.withColumn("step", ceil((end - start) / SUBDIVISIONS).cast("int"))
            .withColumn("start", explode(sequence(start, end - 1, "step")))
            .withColumn("end", least(start + col("step"), end))
            .select(
                "suspect",
                start,
                end,
                _hash_without_range(col("stem"), col("size"), start, end).alias("key"),
            )
        )
        shared = checkpoint_stage(
            find_duplicate_candidates(parts, ["key"]), "line-stretches"
        )
        variants.append(shared.filter(end - start == 1))
        wide = shared.filter(end - start > 1).drop("key")
        if wide.isEmpty():
            return reduce(DataFrame.unionByName, variants)
        stretches = wide.join(stems, "suspect")


def _within_edit_distance(
    one: Column, other: Column, place: Column, max_edits: int
) -> Column:
    """Whether the edit distance is in bounds. What is equal on either side of `place` is cut off first, for speed."""

    def compare(rests: Column) -> Column:
        lengths = F.length(rests[0]), F.length(rests[1])
        tail = greatest(greatest(*lengths) - max_edits, lit(0))
        tail = when(right(rests[0], tail) == right(rests[1], tail), tail).otherwise(0)
        return (
            levenshtein(
                left(rests[0], lengths[0] - tail),
                left(rests[1], lengths[1] - tail),
                max_edits,
            )
            >= 0
        )

    head = when(left(one, place) == left(other, place), place).otherwise(0)
    return bind_once(array(substr(one, head + 1), substr(other, head + 1)), compare)


def _find_near_duplicate_lines(suspects: DataFrame, max_edits: int) -> DataFrame:
    """The places of the lines that are within the edit bound of an earlier one."""
    variants = _find_shared_variants(suspects).join(
        suspects.select("suspect", "place"), "suspect"
    )
    earliest = variants.groupBy("key").agg(
        F.min(struct("place", "suspect")).alias("first")
    )
    later = join_lookup(variants, earliest, ["key"]).filter(
        col("place") > col("first.place")
    )
    pairs = later.groupBy("suspect", col("first.suspect").alias("original")).agg(
        F.min("start").alias("start")
    )
    originals = suspects.select(
        col("suspect").alias("original"), col("line").alias("original_line")
    )
    is_near = _within_edit_distance(
        col("line"), col("original_line"), col("start"), max_edits
    )
    return (
        pairs.join(suspects, "suspect")
        .join(originals, "original")
        .filter(is_near)
        .select("place")
    )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each line that is within `max_edits` insertions, deletions or substitutions of any earlier line.

    Lines end at `\\n` and are ordered by id, null last, then by position; texts that share an id follow their
    hashes. A line of fewer than `min_chars` code points matches only an equal one, since one edit changes its
    meaning. Blank lines always stay. Each edit beyond the first multiplies the work by the length of a line.

    Every row is returned, with the remaining text, `n_lines` and `n_removed`; columns of those names are replaced
    and others are untouched. A null text stays null and has no lines, and an empty one is a blank line. Rows that
    repeat both id and text are one document, and all get its result.
    """
    if max_edits < 0 or min_chars < 1:
        raise ValueError(
            "max_edits must not be negative, and min_chars must be positive"
        )
    key = document_key(id_column, text_column)
    texts = docs.select(key, col(text_column).alias("text"))
    firsts = checkpoint_stage(
        _first_line_occurrences(texts, max_edits, min_chars), "first-lines"
    )
    suspects = checkpoint_stage(
        _find_candidate_lines(texts, firsts, max_edits), "suspect-lines"
    )
    kept = firsts.select("place").join(
        _find_near_duplicate_lines(suspects, max_edits), "place", "left_anti"
    )
    kept = checkpoint_stage(_line_numbers_by_document(kept), "kept-lines")

    def rebuild(lines: Column) -> Column:
        def with_lines(numbers: Column) -> Column:
            before, after = (
                coalesce(array_size(each), lit(0)).cast("long")
                for each in (lines, numbers)
            )
            text = array_join(transform(numbers, lambda number: lines[number]), "\n")
            return (
                col("row")
                .withField(text_column, text)
                .withField("n_lines", before)
                .withField("n_removed", before - after)
            )

        blank = array_compact(
            transform(lines, lambda line, number: when(_is_blank(line), number))
        )
        return bind_once(
            sort_array(concat(blank, coalesce("numbers", array()))), with_lines
        )

    rows = docs.select(key, struct("*").alias("row")).join(kept, "document", "left")
    return rows.select(
        bind_once(split(col("row")[text_column], "\n"), rebuild).alias("row")
    ).select("row.*")
