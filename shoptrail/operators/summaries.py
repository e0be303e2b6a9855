"""Traffic summaries for dashboards: an exact cube and approximate metrics from compact, mergeable sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_date,
    when,
    xxhash64,
)

from shoptrail.functions.events import CLIENT_COLUMN, PURCHASE, is_event, unified_client
from shoptrail.functions.measures import money_sum
from shoptrail.functions.times import SECOND, elapsed
from shoptrail.sources.scratch import materialize

# HyperLogLog with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

HEAVY_HITTER_FIELDS = ("client", "user_agent", "page_url", "referrer")


def build_traffic_cube(labelled_events: DataFrame) -> DataFrame:
    """Build a cube of events, exact distinct clients, purchases and revenue over date, channel and device.

    `rollup_level` is the grouping ID, a bitmask of the rolled-up dimensions: date = 4, channel = 2, device = 1.
    """
    dimensions = ("event_date", "channel", "device")
    client_totals = labelled_events.groupBy(*dimensions, CLIENT_COLUMN).agg(
        count("*").alias("events"),
        count_if(is_event(PURCHASE)).alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        client_totals.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("events").alias("events"),
            count_distinct(CLIENT_COLUMN).alias("clients"),
            F.sum("purchases").alias("purchases"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "rollup_level", *dimensions, "events", "clients", "purchases", "revenue"
        )
    )


def _client_sketch_aggs() -> list[Column]:
    # Hash the client ID first: HLL sketches ignore empty strings, but '' is a valid client ID.
    return [
        count("*").alias("events"),
        hll_sketch_agg(xxhash64(CLIENT_COLUMN), HLL_LG_CONFIG_K).alias("sketch"),
    ]


def build_daily_client_sketches(traceable_events: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of client IDs per date and channel."""
    return traceable_events.groupBy("event_date", "channel").agg(*_client_sketch_aggs())


def estimate_reach_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct clients per channel over an inclusive date range by merging the daily sketches."""
    sketches_in_range = sketches.filter(col("event_date").between(first_day, last_day))
    return sketches_in_range.groupBy("channel").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("clients")
    )


def estimate_daily_and_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct clients per date and channel."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("event_date", "age").alias("event_date"), "channel")
        .agg(
            F.sum(when(is_current_day, col("events"))).alias("events"),
            F.sum(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "clients_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("clients_week"),
        )
        .dropna(subset="events")
    )


def estimate_channel_overlap(labelled_events: DataFrame) -> DataFrame:
    """Estimate the size of the client union and intersection for each pair of major channels.

    A major channel has at least 1% of the events with a client ID, so at most 100 channels are paired.
    """
    sketches = materialize(
        labelled_events.dropna(subset=CLIENT_COLUMN)
        .groupBy("channel")
        .agg(*_client_sketch_aggs()),
        "channels",
    )
    major_channels = sketches.filter(
        col("events") * 100 >= sketches.agg(F.sum("events")).scalar()
    )
    union_size = hll_sketch_estimate(hll_union("a.sketch", "b.sketch"))
    intersection_size = (
        hll_sketch_estimate("a.sketch") + hll_sketch_estimate("b.sketch") - union_size
    )
    return (
        major_channels.agg(
            sort_array(collect_list(struct("channel", "sketch"))).alias("major")
        )
        .select("major", posexplode("major").alias("position", "a"))
        .select(
            "a",
            explode(F.slice("major", col("position") + 2, size("major"))).alias("b"),
        )
        .select(
            col("a.channel").alias("channel_a"),
            col("b.channel").alias("channel_b"),
            union_size.alias("either_clients"),
            greatest(intersection_size, lit(0)).alias("both_clients"),
        )
    )


def estimate_session_length_quantiles(
    sessions: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per date and device, with a rank error of at most 1 / `accuracy`."""
    percentiles = (50, 90, 99)
    duration_seconds = elapsed("session_start", "session_end", SECOND)
    quantiles = percentile_approx(
        duration_seconds, [percentile / 100 for percentile in percentiles], accuracy
    )
    return sessions.groupBy(
        to_date("session_start").alias("session_date"), "device"
    ).agg(
        count("*").alias("sessions"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find values of `HEAVY_HITTER_FIELDS` that occur in at least `min_share` of all events, with estimated counts.

    Each task builds a frequent-items sketch per field, so raw values are never shuffled. The count error is
    below 0.1 * `min_share` of all events, and values with a share below 0.8 * `min_share` are never reported.
    """
    max_items_tracked = int(40 / min_share)
    top_k = int(2 / min_share)
    # Pre-merge the sketches into 256 groups so the final task does not receive one per input split.
    partial_sketches = (
        events.withColumns(
            {"client": unified_client(), "group": spark_partition_id() % 256}
        )
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            *(
                expr(f"approx_top_k_accumulate({name}, {max_items_tracked})").alias(
                    name
                )
                for name in HEAVY_HITTER_FIELDS
            ),
        )
    )
    top_k_by_field = (
        struct(
            lit(name).alias("field_name"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k})"
            ).alias("values"),
        )
        for name in HEAVY_HITTER_FIELDS
    )
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("rows").alias("rows"), array(*top_k_by_field).alias("fields"))
        .select("rows", inline("fields"))
        .select("rows", "field_name", inline("values"))
        .filter(isnotnull("item") & (col("count") >= 0.9 * min_share * col("rows")))
        .select(
            "field_name", col("item").alias("field_value"), col("count").alias("events")
        )
    )
