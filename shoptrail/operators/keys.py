"""Skew-resistant joins, deduplication and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    sequence,
    signum,
    xxhash64,
)

from shoptrail.functions.measures import sort_key
from shoptrail.session import get_shuffle_partitions
from shoptrail.sources.scratch import materialize


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle, which a freshly
    aggregated lookup does not. The null-safe comparison hashes differently, which forces that shuffle.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _find_duplicate_hashes(
    df: DataFrame, keys: Sequence[str], force_duplicate: Column | None = None
) -> DataFrame:
    count = (
        F.count("*")
        if force_duplicate is None
        else F.count("*") + count_if(force_duplicate)
    )
    hash_counts = df.groupBy(xxhash64(*keys).alias("hash")).agg(count.alias("count"))
    return hash_counts.filter(col("count") > 1).select(
        bitwise_not("hash").alias("repeated_hash")
    )


def _matches_duplicate_hash(keys: Sequence[str]) -> Column:
    # Invert the bits to force a separate shuffle of the aggregated hashes, as in `join_lookup`.
    return bitwise_not(xxhash64(*keys)) == col("repeated_hash")


def _flag_duplicate_hashes(
    df: DataFrame, keys: Sequence[str], duplicate_hashes: DataFrame
) -> DataFrame:
    joined = df.join(duplicate_hashes, _matches_duplicate_hash(keys), "left")
    return joined.withColumn("is_contested", isnotnull("repeated_hash")).drop(
        "repeated_hash"
    )


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], keep_others: bool = False
) -> DataFrame:
    """Return all rows with duplicate keys, plus rare false positives from hash collisions.

    With `keep_others`, every row is returned and `is_contested` flags the candidates. The hashes are then
    materialized first, so that Spark knows their size and avoids shuffling `df` if they are small enough.
    """
    duplicate_hashes = _find_duplicate_hashes(df, keys)
    if keep_others:
        return _flag_duplicate_hashes(
            df, keys, materialize(duplicate_hashes, "repeated-keys")
        )
    return df.join(duplicate_hashes, _matches_duplicate_hash(keys), "left_semi")


def flag_duplicate_candidates(df: DataFrame, **key_sets: Sequence[str]) -> DataFrame:
    """Add a boolean column per key set, flagging the rows that `find_duplicate_candidates` returns for those keys."""
    flagged = df
    for name, keys in key_sets.items():
        duplicate_hashes = materialize(
            _find_duplicate_hashes(df, keys), "repeated-keys"
        )
        flagged = _flag_duplicate_hashes(
            flagged, keys, duplicate_hashes
        ).withColumnRenamed("is_contested", name)
    return flagged


def split_duplicate_candidates(
    df: DataFrame,
    keys: Sequence[str],
    also: Column | None = None,
    mark: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with guaranteed unique keys and duplicate candidates, which include rows matching `also`.

    Duplicates are rare and finding them only requires shuffling hashes, so the expensive full-row comparison is
    limited to the candidates. Pass a `mark` that is true for every row with a duplicate key to skip the search.
    """
    if mark is not None:
        is_candidate = mark if also is None else mark | also
        return df.filter(~is_candidate), df.filter(is_candidate)
    duplicate_hashes = materialize(
        _find_duplicate_hashes(df, keys, also), "repeated-keys"
    )
    join_condition = _matches_duplicate_hash(keys)
    return df.join(duplicate_hashes, join_condition, "left_anti"), df.join(
        duplicate_hashes, join_condition, "left_semi"
    )


def split_by_key_conflicts(
    df: DataFrame, existing: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return rows with a guaranteed new, unique, non-null key, the other rows, and the `existing` keys those may match.

    One hash aggregation serves both duplicate detection and the lookup. The other rows are materialized, so
    comparing their keys exactly does not require another full scan.
    """
    key_hash = xxhash64(key)
    hash_col = col("hash")
    count = col("count")
    hash_counts = df.groupBy(key_hash.alias("hash")).agg(F.count(key).alias("count"))
    # Invert the bits to force a separate shuffle, so no task both aggregates the hashes and sorts the existing keys.
    same_hash = bitwise_not(key_hash) == bitwise_not(hash_col)
    matched_keys = existing.select(key).join(
        hash_counts.filter(count > 0), same_hash, "left_semi"
    )
    duplicate_or_null = hash_counts.filter(
        (count > 1) | (hash_col == xxhash64(lit(None)))
    ).select("hash")
    conflicts = matched_keys.withColumn("hash", key_hash).unionByName(
        duplicate_or_null, allowMissingColumns=True
    )
    conflicts = materialize(conflicts, "contested-keys")
    unique_rows, candidates = (
        df.join(conflicts.drop(key), key_hash == hash_col, how)
        for how in ("left_anti", "left_semi")
    )
    return (
        unique_rows,
        materialize(candidates, "contested-arrivals"),
        conflicts.select(key).dropna(),
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `order_by` columns of each key's first row (nulls last), with the key's row count as `copies`."""
    groups = df.groupBy(*keys).agg(
        F.min(sort_key(*order_by)).alias("first"), F.count("*").alias("copies")
    )
    return groups.select(
        *keys, *(col("first")[name].alias(name) for name in order_by), "copies"
    )


def expand_copies(df: DataFrame, block: int = 100_000) -> DataFrame:
    """Repeat each row `copies` times, replacing that column with a 1-based `occurrence` number.

    Rows with more than `block` copies are first split into blocks and repartitioned to spread the work across tasks.
    """
    copies, start = col("copies"), col("start")
    single_block = df.filter(copies.between(1, block)).withColumn("start", lit(1))
    multi_block = (
        df.filter(copies > block)
        .withColumn("start", explode(sequence(lit(1), copies, lit(block))))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "start")
    )
    occurrence = explode(sequence(start, least(start + (block - 1), copies)))
    return (
        single_block.unionByName(multi_block)
        .withColumn("occurrence", occurrence)
        .drop("copies", "start")
    )


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows with a strictly higher `value_col`, which must not be null.

    Distinct values are ranked within narrow logarithmic buckets, so only a few thousand bucket totals,
    rather than all rows, need a global sort.
    """
    value = col(value_col).cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * 100)
    value_counts = df.groupBy(value_col).count().withColumn("band", bucket)

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    bucket_counts = value_counts.groupBy("band").agg(F.sum("count").alias("count"))
    offsets = bucket_counts.select(
        "band", count_preceding(Window.orderBy(desc("band"))).alias("offset")
    )
    rank = (
        1
        + col("offset")
        + count_preceding(Window.partitionBy("band").orderBy(desc(value_col)))
    )
    return join_lookup(
        df,
        value_counts.join(offsets, "band").select(value_col, rank.alias(rank_col)),
        [value_col],
    )
