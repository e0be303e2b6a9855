"""Attribution queries: table rebuilds and upserts, and reports on customer journeys."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import DAY, day_range
from shoptrail.operators import clicks, journeys, markov
from shoptrail.operators.attribution import LOOKBACK, build_attribution
from shoptrail.operators.identity import linked_persons
from shoptrail.operators.multi_touch import compute_multi_touch_attribution
from shoptrail.plans.refreshing import refresh_attribution
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries import FIRST_DAY, LAST_DAY, RUN_DATE
from shoptrail.queries.inputs import (
    load_staged_events,
    get_seeded_warehouse,
    traced_events,
)
from shoptrail.sources.datasets import raw_events


def _build_journeys(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> journeys.Journeys:
    return journeys.Journeys.of(traced_events(spark, data_dir), lookback)


def attribution_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild first-click and last-click attribution for all purchases, partitioned by purchase date."""
    table = Warehouse(spark, root).rebuilt_attribution
    table.replace(build_attribution(load_staged_events(spark, data_dir, root)))
    return table.read()


def attribution_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Attribute the previous day's purchases and upsert them into the attribution table."""
    return attribution_catch_up(spark, data_dir, run_date - DAY, run_date - DAY, root)


def attribution_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    root: str | None = None,
) -> DataFrame:
    """Backfill the attribution table for a date range in a single pass."""
    table = get_seeded_warehouse(spark, data_dir, root).attribution
    refresh_attribution(
        table, load_staged_events(spark, data_dir, root), day_range(first_day, last_day)
    )
    return table.read()


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchase events into one order per transaction."""
    return journeys.unique_orders(traced_events(spark, data_dir))


def order_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return touchpoint counts and times per order and channel for the week before the order."""
    return clicks.order_touchpoints(_build_journeys(spark, data_dir))


def attribution_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its first, last and last non-direct channel by event time."""
    return clicks.attribute_by_time(_build_journeys(spark, data_dir))


def channel_first_vs_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily first-click, last-click and assisted revenue per channel."""
    return clicks.first_versus_last(_build_journeys(spark, data_dir))


def attribution_multi_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate order revenue to channels using linear, time-decay and position-based models."""
    return compute_multi_touch_attribution(_build_journeys(spark, data_dir))


def attribution_lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-click revenue across lookback windows from 1 to 30 days."""
    return clicks.lookback_sensitivity(
        _build_journeys(spark, data_dir, max(clicks.LOOKBACK_DAYS) * DAY)
    )


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by conversion path, the sequence of channels that led to the order."""
    return clicks.conversion_paths(_build_journeys(spark, data_dir))


def stitched_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each order's first click across the buyer's linked client ids, so an id change does not hide it."""
    return clicks.stitched_attribution(
        traced_events(spark, data_dir), linked_persons(raw_events(spark, data_dir))
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by removal effect, the share that would be lost without each channel."""
    return markov.markov_attribution(traced_events(spark, data_dir))
