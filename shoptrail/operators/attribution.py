"""Build and upsert the attribution table, which credits each purchase to a first and a last channel.

Here, first and last mean the lexicographic minimum and maximum channel name. `clicks` attributes by time instead.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    unix_date,
)

from shoptrail.functions.events import CLIENT_COLUMN, is_traceable
from shoptrail.functions.measures import (
    Measures,
    max_measure,
    merge_partial_measures,
    min_measure,
)
from shoptrail.functions.times import DAY, WEEK, between_days, on_days, time_bucket
from shoptrail.operators.keys import join_lookup
from shoptrail.operators.staging import get_purchase_events
from shoptrail.operators.timeline import with_lookback_measures
from shoptrail.schemas import ATTRIBUTION_SCHEMA, STORED_ATTRIBUTION_SCHEMA
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import ChangeSet

LOOKBACK = WEEK

# Columns that an upsert overwrites for an existing transaction.
CREDIT_COLUMNS = ("revenue", "first_click_channel", "last_click_channel")

_CHANNEL_MEASURES: Measures = {
    "first_click_channel": min_measure("channel"),
    "last_click_channel": max_measure("channel"),
}


def merge_duplicate_purchases(attributed: DataFrame) -> DataFrame:
    """Merge rows with the same transaction id, revenue and date, aggregating their channels."""
    merged = attributed.groupBy("transaction_id", "revenue", "purchase_date").agg(
        *merge_partial_measures(_CHANNEL_MEASURES)
    )
    return merged.select(*ATTRIBUTION_SCHEMA.names)


def channel_touch_ranges(touches: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the `first` and `last` touch time per client, channel and lookback-sized `period`.

    A range is shorter than the lookback, so a lookback window containing any of its touches also contains an endpoint.
    """
    grouped = touches.groupBy(
        CLIENT_COLUMN, "channel", time_bucket("ts", lookback).alias("period")
    )
    return grouped.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def distinct_purchases(staged_events: DataFrame) -> DataFrame:
    """Return the deduplicated client, timestamp, transaction id and revenue of the purchase events."""
    return (
        get_purchase_events(staged_events)
        .select(CLIENT_COLUMN, "ts", "transaction_id", "revenue")
        .distinct()
    )


def attribute_stored_purchases(
    purchases: DataFrame, touch_ranges: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each row of the materialized `distinct_purchases` using its client's `channel_touch_ranges`."""
    buyer_ranges = materialize(
        join_lookup(
            touch_ranges, purchases.select(CLIENT_COLUMN).distinct(), [CLIENT_COLUMN]
        ),
        "channel-runs",
    )
    touches = buyer_ranges.withColumn(
        "ts", explode(array_distinct(array("first", "last")))
    )
    attributed = with_lookback_measures(
        touches, purchases, [CLIENT_COLUMN], "ts", lookback, _CHANNEL_MEASURES
    )
    return attributed.withColumn("purchase_date", to_date("ts")).select(
        *ATTRIBUTION_SCHEMA.names
    )


def build_attribution(
    staged_events: DataFrame, days: Sequence[date] = (), lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Build attribution rows for purchases on `days`, or on all days if empty. Anonymous purchases are excluded.

    Every event counts as a touch, including the purchase itself. Only the days within the lookback are read.
    """
    target_events = touches = staged_events.filter(is_traceable())
    if days:
        target_events = target_events.filter(on_days(days))
        touches = touches.filter(
            between_days(min(days) - math.ceil(lookback / DAY) * DAY, max(days))
        )
    purchases = materialize(distinct_purchases(target_events), "purchases")
    return merge_duplicate_purchases(
        attribute_stored_purchases(
            purchases, channel_touch_ranges(touches, lookback), lookback
        )
    )


def attributable_purchases(staged_events: DataFrame) -> DataFrame:
    """Return the rows of `build_attribution` without the channel columns, which avoids the lookback."""
    purchases = get_purchase_events(staged_events.filter(is_traceable()))
    return purchases.select(
        "transaction_id", "revenue", col("event_date").alias("purchase_date")
    ).distinct()


def latest_per_transaction(attributed: DataFrame) -> DataFrame:
    """Return one row per non-null transaction id, matching the result of successive daily upserts.

    Each row has the earliest purchase date and the `CREDIT_COLUMNS` of its `latest_date`. Ties go to the highest revenue.
    """
    return (
        attributed.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(
            F.min("purchase_date").alias("purchase_date"),
            F.max(
                struct(col("purchase_date").alias("latest_date"), *CREDIT_COLUMNS)
            ).alias("latest"),
        )
        .select("transaction_id", "purchase_date", "latest.*")
    )


def initial_insert_rows(attributed: DataFrame) -> DataFrame:
    """Return the date and revenue of the rows that daily upserts insert into an empty table, before any update."""
    first_version = F.max(
        struct(-unix_date("purchase_date"), "revenue", "purchase_date")
    )
    keyed_rows = (
        attributed.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(first_version.alias("first"))
    )
    null_key_rows = attributed.filter(isnull("transaction_id")).select(
        "purchase_date", "revenue"
    )
    return keyed_rows.select("first.purchase_date", "first.revenue").unionByName(
        null_key_rows
    )


def upsert_attribution(
    stored: DataFrame, attributed: DataFrame, days: Sequence[date]
) -> ChangeSet:
    """Upsert the attribution rows of `days` by transaction id, with the same result as one run per day.

    An existing id takes the new `CREDIT_COLUMNS`, even if null, but keeps its stored purchase date. Rows with
    a null id cannot be matched, so all such rows on `days` are replaced. The operation is idempotent.
    """
    latest = latest_per_transaction(attributed).withColumn(
        "last_updated_date", date_add("latest_date", 1)
    )
    incoming_ids = latest.select("transaction_id", lit(True).alias("is_resent"))
    flagged = join_lookup(stored, incoming_ids, ["transaction_id"], "left")
    is_replaced = isnotnull("is_resent") | (
        isnull("transaction_id") & col("purchase_date").isin(*days)
    )
    stored_dates = stored.select(
        "transaction_id", col("purchase_date").alias("stored_date")
    )
    keyed_rows = latest.join(stored_dates, "transaction_id", "left")
    keyed_rows = keyed_rows.withColumn(
        "purchase_date", coalesce("stored_date", "purchase_date")
    )
    null_key_rows = attributed.filter(isnull("transaction_id")).withColumn(
        "last_updated_date", date_add("purchase_date", 1)
    )
    columns = STORED_ATTRIBUTION_SCHEMA.names
    added = keyed_rows.select(*columns).unionByName(null_key_rows)
    return ChangeSet(
        flagged.filter(~is_replaced).select(*columns),
        flagged.filter(is_replaced).select(*columns),
        added,
    )
