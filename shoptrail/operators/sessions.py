"""Sessionization: split each client's events wherever inactivity exceeds the session gap.

Null client IDs are treated as one client.

A client's events within one gap-wide time bucket always belong to the same session, so events are
pre-aggregated by bucket before any shuffle and only the buckets are sorted. This limits skew: with the
default gap, even a continuously active client has at most 48 buckets a day, whatever its event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.events import (
    ADD_TO_CART,
    CHECKOUT_START,
    CLIENT_COLUMN,
    PAGE_VIEW,
    PURCHASE,
    is_event,
)
from shoptrail.functions.measures import (
    Measures,
    count_if_measure,
    max_measure,
    merge_partial_measures,
    aggregate_measures,
    row_count,
    min_measure,
    sort_key,
    sum_measure,
)
from shoptrail.functions.times import MINUTE, SECOND, elapsed, time_bucket
from shoptrail.schemas import MONEY_SUM, SESSIONS_SCHEMA

SESSION_GAP = 30 * MINUTE


def activity_measures() -> Measures:
    """Return the measures for a session's event counts and revenue."""
    return {
        "page_views": count_if_measure(is_event(PAGE_VIEW)),
        "add_to_carts": count_if_measure(is_event(ADD_TO_CART)),
        "checkouts_started": count_if_measure(is_event(CHECKOUT_START)),
        "purchases": count_if_measure(is_event(PURCHASE)),
        "session_revenue": sum_measure("revenue"),
    }


def session_table_measures() -> Measures:
    """Return the session table's measures. Channels and device are chosen alphabetically, not chronologically."""
    return {
        **activity_measures(),
        "first_channel": min_measure("channel"),
        "last_channel": max_measure("channel"),
        "device": min_measure("device"),
    }


def _with_bounds(measures: Measures) -> Measures:
    return {
        "session_start": min_measure("ts"),
        "session_end": max_measure("ts"),
        **measures,
    }


def build_partial_sessions(
    events: DataFrame,
    measures: Measures,
    gap: timedelta = SESSION_GAP,
    keys: Sequence[str] = (CLIENT_COLUMN,),
) -> DataFrame:
    """Aggregate events into one partial session per key and time bucket, with its start, end and measures."""
    return (
        events.filter(isnotnull("ts"))
        .groupBy(time_bucket("ts", gap).alias("slice"), *keys)
        .agg(*aggregate_measures(_with_bounds(measures)))
    )


def assign_session_ids(
    partial_sessions: DataFrame,
    gap: timedelta = SESSION_GAP,
    keys: Sequence[str] = (CLIENT_COLUMN,),
) -> DataFrame:
    """Add `session_id` (starting at 1 per key) and `previous_end` to partial sessions, which may overlap."""
    key_window = Window.partitionBy(*keys).orderBy("session_start")
    previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        col("session_start") <= col("previous_end") + gap, 0
    ).otherwise(1)
    return partial_sessions.withColumn("previous_end", previous_end).withColumn(
        "session_id", F.sum(new_session_flag).over(key_window)
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    measures: Measures,
    gap: timedelta = SESSION_GAP,
    keys: Sequence[str] = (CLIENT_COLUMN,),
) -> DataFrame:
    """Merge partial sessions that are at most `gap` apart and assign session IDs."""
    partials_with_ids = assign_session_ids(partial_sessions, gap, keys)
    return partials_with_ids.groupBy(*keys, "session_id").agg(
        *merge_partial_measures(_with_bounds(measures))
    )


def sessionize(
    events: DataFrame,
    measures: Measures,
    gap: timedelta = SESSION_GAP,
    keys: Sequence[str] = (CLIENT_COLUMN,),
) -> DataFrame:
    """Return one row per session with its keys, ID, start, end and measures. Drops events with a null timestamp."""
    return merge_partial_sessions(
        build_partial_sessions(events, measures, gap, keys), measures, gap, keys
    )


def build_sessions(
    staged_events: DataFrame,
    gap: timedelta = SESSION_GAP,
    keys: Sequence[str] = (CLIENT_COLUMN,),
) -> DataFrame:
    """Build the session table rows from staged events."""
    sessions = sessionize(staged_events, session_table_measures(), gap, keys)
    return sessions.withColumn(
        "session_revenue", col("session_revenue").cast(MONEY_SUM)
    )


def entry_exit_measures() -> Measures:
    """Return measures for a session's earliest and latest events, as structs that include channel and device."""
    event_sort_key = sort_key("ts", "pkey", "channel", "device")
    return {"entry": min_measure(event_sort_key), "exit": max_measure(event_sort_key)}


def build_sessions_by_time(
    staged_events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Like `build_sessions`, but take channels from the first and last events, and device from the first."""
    sessions = sessionize(
        staged_events, {**activity_measures(), **entry_exit_measures()}, gap
    )
    return sessions.withColumns(
        {
            "session_revenue": col("session_revenue").cast(MONEY_SUM),
            "first_channel": col("entry.channel"),
            "last_channel": col("exit.channel"),
            "device": col("entry.device"),
        }
    ).select(*SESSIONS_SCHEMA.names)


def tag_events_with_sessions(
    staged_events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Tag each timestamped event with the previous event's timestamp, a new-session flag and its session ID.

    Time bucketing cannot relieve skew from duplicates that share a timestamp. So within each input partition
    (`lane`), only the first is sorted with the rest of its bucket; the others use their own timestamp as `prev_ts`.
    """
    # Use a non-null surrogate for the client ID so that the join and both windows share one shuffle.
    client_key = coalesce(concat(col(CLIENT_COLUMN), lit("+")), lit("")).alias("owner")
    bucket_keys = ["slice", "owner"]
    partial_sessions = assign_session_ids(
        build_partial_sessions(staged_events, {}, gap), gap
    ).select("slice", client_key, "session_id", "previous_end")
    events = (
        staged_events.filter(isnotnull("ts"))
        .select(
            time_bucket("ts", gap).alias("slice"),
            client_key,
            CLIENT_COLUMN,
            "pkey",
            "ts",
            spark_partition_id().alias("lane"),
        )
        .join(partial_sessions, bucket_keys)
    )
    ts = col("ts")
    is_duplicate_ts = col("is_copy")
    order_columns = ("ts", asc_nulls_last("pkey"))
    input_partition_window = Window.partitionBy(*bucket_keys, "lane").orderBy(
        *order_columns
    )
    bucket_window = Window.partitionBy(
        *bucket_keys, when(is_duplicate_ts, col("lane"))
    ).orderBy(*order_columns)
    previous_ts = when(is_duplicate_ts, ts).otherwise(
        coalesce(lag(ts).over(bucket_window), "previous_end")
    )
    return (
        events.withColumn(
            "is_copy", lag(ts).over(input_partition_window).eqNullSafe(ts)
        )
        .withColumn("prev_ts", previous_ts)
        .withColumn(
            "new_session_flag", when(ts <= col("prev_ts") + gap, 0).otherwise(1)
        )
        .select(
            CLIENT_COLUMN, "pkey", "ts", "prev_ts", "new_session_flag", "session_id"
        )
    )


def compute_gap_sensitivity(
    staged_events: DataFrame, gaps_in_minutes: Sequence[int] = (5, 15, 30, 60, 1440)
) -> DataFrame:
    """Compute session counts, conversions and mean duration for each gap in a single pass over the events."""
    start, end, previous_end, next_start = map(
        col, ("session_start", "session_end", "previous_end", "next_start")
    )
    measures = {
        "events": row_count(),
        "purchases": count_if_measure(is_event(PURCHASE)),
    }
    client_window = Window.partitionBy(CLIENT_COLUMN).orderBy(start)
    preceding_window = client_window.rowsBetween(Window.unboundedPreceding, -1)
    has_purchase = col("purchases") > 0
    partial_sessions = build_partial_sessions(
        staged_events, measures, min(gaps_in_minutes) * MINUTE
    ).withColumns(
        {
            "previous_end": lag(end).over(client_window),
            "next_start": lead(start).over(client_window),
            "previous_purchase": F.max(when(has_purchase, start)).over(
                preceding_window
            ),
        }
    )

    session_start_columns, gap_metrics = {}, []
    for minutes in gaps_in_minutes:
        starts_session = previous_end.isNull() | (
            start > previous_end + minutes * MINUTE
        )
        ends_session = next_start.isNull() | (next_start > end + minutes * MINUTE)
        session_start_columns[f"opened_{minutes}"] = F.max(
            when(starts_session, start)
        ).over(client_window)
        no_prior_purchase_in_session = coalesce(
            col("previous_purchase") < col(f"opened_{minutes}"), lit(True)
        )
        total_seconds = F.sum(
            elapsed(when(starts_session, start).otherwise(previous_end), end, SECOND)
        )
        gap_metrics.append(
            struct(
                lit(minutes).alias("gap_minutes"),
                count_if(starts_session).alias("sessions"),
                count_if(starts_session & ends_session & (col("events") == 1)).alias(
                    "single_event_sessions"
                ),
                count_if(has_purchase & no_prior_purchase_in_session).alias(
                    "converting_sessions"
                ),
                try_divide(total_seconds, count_if(starts_session)).alias(
                    "mean_seconds"
                ),
            )
        )
    return (
        partial_sessions.withColumns(session_start_columns)
        .agg(array(*gap_metrics).alias("totals"))
        .select(inline("totals"))
    )
