"""Test the skew-handling operators against brute-force reference implementations."""

from datetime import datetime, timedelta
from itertools import zip_longest

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, timestamp_seconds

from shoptrail.functions.measures import (
    max_measure,
    row_count,
    min_measure,
    sum_measure,
)
from shoptrail.functions.times import HOUR, MINUTE, SECOND, time_bucket
from shoptrail.operators.keys import (
    expand_copies,
    join_lookup,
    rank_descending,
    split_duplicate_candidates,
)
from shoptrail.operators.timeline import pair_consecutive_steps, with_lookback_measures
from shoptrail.schemas import COUNT, STRING, TIMESTAMP, columns
from tests.builders import make_df
from tests.comparing import assert_same_rows

POINTS_SCHEMA = columns(key=STRING, ts=TIMESTAMP, value=COUNT)
KEY_VALUE_SCHEMA = columns(key=STRING, value=COUNT)

# Timestamps before and after the epoch, on time bucket boundaries and one microsecond to either side.
timestamp_strategy = st.builds(
    lambda steps, offset_us: datetime(1970, 1, 1)
    + timedelta(minutes=5 * steps, microseconds=offset_us),
    st.integers(-30, 30),
    st.sampled_from([0, 0, 1, -1]),
)
points_strategy = st.lists(
    st.tuples(st.sampled_from("aab"), timestamp_strategy, st.integers(-9, 9)),
    min_size=80,
    max_size=120,
    unique=True,
)


@pytest.mark.parametrize("length", [15 * MINUTE, 35 * MINUTE, 2 * HOUR])
@given(points=points_strategy)
def test_lookback_matches_range_join(spark, length, points):
    measures = {
        "rows": row_count(),
        "sum": sum_measure("value"),
        "first": min_measure("ts"),
        "most": max_measure("value"),
    }
    probes, points = points[::2], points[20:]
    expected = []
    for key, ts, value in probes:
        in_window = [
            point
            for point in points
            if point[0] == key and ts - length <= point[1] <= ts
        ]
        values = [point[2] for point in in_window]
        aggregates = (
            (len(in_window), sum(values), min(in_window)[1], max(values))
            if in_window
            else (None,) * 4
        )
        expected.append((key, ts, value, *aggregates))
    result_df = with_lookback_measures(
        make_df(spark, points, POINTS_SCHEMA),
        make_df(spark, probes, POINTS_SCHEMA),
        ["key"],
        "ts",
        length,
        measures,
    )
    assert_same_rows(result_df, expected)


def test_lookback_avoids_quadratic_join_on_hot_key(spark):
    size = 200_000
    points_df = spark.range(size).select(
        lit("busy").alias("key"), timestamp_seconds("id").alias("ts")
    )
    result_df = with_lookback_measures(
        points_df, points_df, ["key"], "ts", size * SECOND, {"rows": row_count()}
    )
    assert result_df.agg(F.sum("rows")).first()[0] == size * (size + 1) // 2


@given(points=points_strategy)
def test_consecutive_pairs_span_time_buckets(spark, points):
    expected = []
    for key in "ab":
        steps = sorted(point[1:] for point in points if point[0] == key)
        expected += [
            (key, *step, *next_step)
            for step, next_step in zip_longest(steps, steps[1:], fillvalue=(None, None))
        ]
    bucketed_df = make_df(spark, points, POINTS_SCHEMA).withColumn(
        "slice", time_bucket("ts", HOUR)
    )
    assert_same_rows(
        pair_consecutive_steps(bucketed_df, ["key"], ["ts", "value"]).select(
            "key", "this.*", "next.*"
        ),
        expected,
    )


@given(
    values=st.lists(
        st.integers(-5, 5) | st.integers(1000, 1020) | st.integers(-(10**15), 10**15),
        min_size=30,
    )
)
def test_rank_is_one_plus_count_of_greater_values(spark, values):
    ranked_df = rank_descending(
        make_df(spark, zip(values), columns(value=COUNT)), "value", "rank"
    )
    assert_same_rows(
        ranked_df,
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )


def test_expand_copies_spreads_large_counts_across_partitions(spark):
    df = make_df(
        spark,
        [("none", 0), ("few", 10), ("many", 95)],
        columns(key=STRING, copies=COUNT),
    )
    expanded = (
        expand_copies(df, block=10).withColumn("task", spark_partition_id()).collect()
    )
    expected = [(key, i + 1) for key, copies in df.collect() for i in range(copies)]
    assert_same_rows([row[:2] for row in expanded], expected)
    assert len({row.task for row in expanded if row.key == "many"}) > 2


def test_key_matching_is_null_safe(spark):
    df = make_df(spark, [(None, 1), (None, 2), ("", 3), ("a", 4)], KEY_VALUE_SCHEMA)
    unique_df, duplicates_df = split_duplicate_candidates(df, ["key"])
    assert_same_rows(unique_df, [("", 3), ("a", 4)])
    assert_same_rows(duplicates_df, [(None, 1), (None, 2)])
    assert_same_rows(
        join_lookup(df, make_df(spark, [(None,)], columns(key=STRING)), ["key"]),
        duplicates_df,
    )
