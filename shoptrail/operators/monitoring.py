"""Daily health metrics: volume, freshness, bot share and revenue reconciliation."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    when,
)

from shoptrail.functions.agents import is_monitored_bot
from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.functions.measures import money_sum
from shoptrail.functions.times import HOUR, elapsed, on_days, scheduled_run_time, to_utc
from shoptrail.operators.staging import get_purchase_events
from shoptrail.schemas import DASHBOARD_SCHEMA, HEALTH_LOG_SCHEMA, MONEY_SUM


def daily_traffic(staged_events: DataFrame) -> DataFrame:
    """Aggregate event count, latest timestamp, raw revenue and bot share by event date. Supports streaming input."""
    return (
        staged_events.dropna(subset="event_date")
        .groupBy(col("event_date").alias("monitor_date"))
        .agg(
            count("*").alias("raw_event_count"),
            F.max("ts").alias("max_timestamp"),
            money_sum("revenue").alias("raw_revenue_sum"),
            count_if(is_monitored_bot()).alias("bot_event_count"),
        )
        .withColumn(
            "bot_percentage", 100.0 * col("bot_event_count") / col("raw_event_count")
        )
    )


def build_health_rows(
    staged_events: DataFrame,
    attribution: DataFrame,
    days: Sequence[date],
    now: datetime | None = None,
) -> DataFrame:
    """Build one health log row for each of `days`, including days with no events.

    Data freshness is measured at `now` if given, otherwise at each day's scheduled run time.
    """
    date_spine = staged_events.sparkSession.range(1).select(
        explode(lit(sorted(set(days)))).alias("monitor_date")
    )
    attribution_totals = (
        attribution.filter(col("purchase_date").isin(*days))
        .groupBy(col("purchase_date").alias("monitor_date"))
        .agg(
            money_sum("revenue").alias("daily_revenue"),
            count("*").alias("purchase_count"),
        )
    )
    measured_at = lit(to_utc(now)) if now else scheduled_run_time(col("monitor_date"))
    zero_fill_columns = [
        "daily_revenue",
        "purchase_count",
        "raw_event_count",
        "raw_revenue_sum",
        "bot_event_count",
    ]
    return (
        date_spine.join(
            daily_traffic(staged_events.filter(on_days(days))), "monitor_date", "left"
        )
        .join(attribution_totals, "monitor_date", "left")
        .fillna(0, zero_fill_columns)
        .withColumn("data_age_hours", elapsed("max_timestamp", measured_at, HOUR))
        .withColumn(
            "reconciliation_diff",
            F.abs(col("daily_revenue") - col("raw_revenue_sum")).cast(MONEY_SUM),
        )
        .select(*HEALTH_LOG_SCHEMA.names)
    )


def upsert_health(
    health_log: DataFrame, new_rows: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the health log with its rows for `days` replaced by `new_rows`."""
    return health_log.filter(~col("monitor_date").isin(*days)).unionByName(new_rows)


def dashboard(health_log: DataFrame, days: int = 30) -> DataFrame:
    """Return the latest `days` rows of the health log in descending date order."""
    return (
        health_log.select(*DASHBOARD_SCHEMA.names)
        .orderBy(desc("monitor_date"))
        .limit(days)
    )


def reconciliation_breakdown(staged_events: DataFrame) -> DataFrame:
    """Break down each day's raw revenue into anonymous, attributed and duplicate (`repeated_revenue`) amounts.

    `resent_revenue` is the portion of attributed revenue whose transaction was already attributed on an
    earlier date, and so remains under that date in the attribution table.
    """
    revenue = col("revenue")
    report_count = col("count")
    has_client = col("known")
    transactions = (
        get_purchase_events(staged_events.dropna(subset="ts"))
        .groupBy(
            "transaction_id",
            "event_date",
            isnotnull(CLIENT_COLUMN).alias("known"),
            revenue,
        )
        .agg(count("*").alias("count"), F.sum(revenue).alias("reported"))
        .groupBy("transaction_id", "event_date", has_client)
        .agg(
            F.sum(report_count).alias("purchases"),
            F.sum(when(revenue.isNull(), report_count).otherwise(0)).alias("unpriced"),
            F.sum("reported").alias("reported"),
            F.sum(revenue).alias("once"),
        )
    )
    first_attributed_date = F.min(when(has_client, col("event_date"))).over(
        Window.partitionBy("transaction_id")
    )
    is_resent = (
        has_client
        & isnotnull("transaction_id")
        & (col("event_date") > first_attributed_date)
    )
    return (
        transactions.withColumn("resent", is_resent)
        .groupBy(col("event_date").alias("purchase_date"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("unpriced").alias("unpriced"),
            money_sum("reported").alias("raw_revenue"),
            money_sum(when(~has_client, col("reported"))).alias("anonymous_revenue"),
            money_sum(when(has_client, col("once"))).alias("attributed_revenue"),
            money_sum(when(has_client, col("reported") - col("once"))).alias(
                "repeated_revenue"
            ),
            money_sum(when(col("resent"), col("once"))).alias("resent_revenue"),
        )
    )
