"""Ordered per-key computations that avoid skew by never processing a key's full history in one task.

Each key's timeline is split into fixed-width time buckets (the `slice` column). Window functions run within
a bucket, and cross-bucket state is carried by one summary row per bucket. The largest task therefore scales
with the size of a single bucket, and no range join is needed.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from shoptrail.functions.measures import (
    Measures,
    merge_partial_measures,
    row_measure_columns,
)
from shoptrail.functions.times import MINUTE, SECOND, floor_to_multiple, to_micros

TIME_BUCKET_WIDTH = 15 * MINUTE

# Each event yields a head (prefix) row when it enters the lookback window, at its own timestamp, and a tail
# (suffix) row when it leaves. Probes are the rows that the measures are computed for.
_HEAD, _PROBE, _TAIL = range(3)


def pair_consecutive_steps(
    steps: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Pair each step with the next step for the same key, as `this` and `next` structs of the `order` columns.

    `next` is null for a key's last step. Steps must be distinct and have a `slice` column that is
    non-decreasing when sorted by `order`.
    """
    step = struct(*order)
    bucket_window = Window.partitionBy("slice", *keys).orderBy(*order)
    within_bucket_pairs = steps.select(
        *keys, step.alias("this"), lead(step).over(bucket_window).alias("next")
    )
    cross_bucket_pairs = (
        steps.groupBy("slice", *keys)
        .agg(F.min(step).alias("first"), F.max(step).alias("this"))
        .select(
            *keys,
            "this",
            lead("first")
            .over(Window.partitionBy(*keys).orderBy("slice"))
            .alias("next"),
        )
    )
    return within_bucket_pairs.filter(isnotnull("next")).unionByName(cross_bucket_pairs)


def _build_prefix_suffix_rows(events: DataFrame, lookback_micros: int) -> DataFrame:
    event_micros = col("at")
    exploded = events.withColumn("role", explode(lit([_HEAD, _TAIL])))
    return exploded.withColumn(
        "at",
        when(col("role") == _TAIL, event_micros + lookback_micros).otherwise(
            event_micros
        ),
    )


def _aggregate_within_buckets(
    boundary_rows: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    bucket_width: int,
    measures: Measures,
) -> DataFrame:
    """For each probe, aggregate the head rows at or before it and the tail rows at or after it in its bucket."""
    role = col("role")
    bucket_window = Window.partitionBy("slice", *keys)
    asc_window = bucket_window.orderBy("at")
    desc_window = bucket_window.orderBy(desc("at"))
    prefix_aggs = {
        f"head_{name}": measure.aggregate(when(role == _HEAD, col(name))).over(
            asc_window
        )
        for name, measure in measures.items()
    }
    suffix_aggs = {
        f"tail_{name}": measure.aggregate(name).over(desc_window)
        for name, measure in measures.items()
    }
    merged_measures = (
        measure.merge(col(f"head_{name}"), col(f"tail_{name}")).alias(name)
        for name, measure in measures.items()
    )
    return (
        boundary_rows.unionByName(
            probes.withColumn("role", lit(_PROBE)), allowMissingColumns=True
        )
        .withColumn("slice", floor_to_multiple(col("at"), bucket_width))
        .withColumns(prefix_aggs)
        .filter(role != _HEAD)
        .withColumns(suffix_aggs)
        .filter(role == _PROBE)
        .select(*probes.columns, *merged_measures)
    )


def with_lookback_measures(
    events: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    anchor: Column | str,
    lookback: timedelta,
    measures: Measures,
) -> DataFrame:
    """Add `measures` to each row of `df`, aggregated over its key's events with `ts` in [anchor - lookback, anchor].

    A measure is null if the window has no events. Keys and timestamps must not be null. Both inputs are
    scanned more than once, and large numbers of identical events should be pre-aggregated.

    The window consists of a suffix of one bucket, some full buckets, and a prefix of the anchor's bucket. The
    suffix is shifted by `lookback` into the anchor's bucket, and the full buckets are aggregated into one row
    there by the same method. The cost is linear in the input sizes, regardless of how many pairs match.
    """
    if lookback < SECOND:
        raise ValueError(f"a lookback must last at least a second, not {lookback}")
    lookback_micros = to_micros(lookback)
    bucket_width = math.gcd(lookback_micros, to_micros(TIME_BUCKET_WIDTH))
    bucket_start = floor_to_multiple(col("at"), bucket_width)
    events = events.select(
        *keys, unix_micros("ts").alias("at"), *row_measure_columns(measures)
    )
    probes = df.withColumn("at", unix_micros(anchor))
    probe_buckets = probes.select(*keys, bucket_start.alias("start")).distinct()

    # Full buckets start strictly between `start - lookback_micros` and the probe bucket's `start`.
    bucket_summaries = events.groupBy(*keys, bucket_start.alias("at")).agg(
        *merge_partial_measures(measures)
    )
    bucket_probes = probe_buckets.withColumn("at", col("start") - 1)
    full_bucket_totals = _aggregate_within_buckets(
        _build_prefix_suffix_rows(bucket_summaries, lookback_micros - 2),
        bucket_probes,
        keys,
        lookback_micros - 2,
        measures,
    )
    boundary_rows = (
        _build_prefix_suffix_rows(events, lookback_micros)
        .withColumn("start", bucket_start)
        .join(probe_buckets, [*keys, "start"], "left_semi")
        .unionByName(
            full_bucket_totals.withColumns({"at": col("start"), "role": lit(_HEAD)})
        )
    )
    return _aggregate_within_buckets(
        boundary_rows.drop("start"), probes, keys, bucket_width, measures
    ).drop("at")
