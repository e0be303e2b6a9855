"""Staging queries: enrich events with the derived columns that downstream jobs depend on."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.channels import (
    clean_channel,
    clean_channel_step,
    staged_channel,
)
from shoptrail.operators.staging import with_channels
from shoptrail.plans.refreshing import refresh_staging
from shoptrail.plans.warehouse import Warehouse
from shoptrail.sources.datasets import raw_events, read_feed


def stage_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage events by date with their client, channel, device and revenue, and register the `staged_events` view."""
    return refresh_staging(
        Warehouse(spark, root).staging, read_feed(spark, data_dir, "raw_events")
    )


def event_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event the channel used by the staging, session and attribution tables."""
    return with_channels(raw_events(spark, data_dir), channel=staged_channel).select(
        "pkey", "ts", "channel"
    )


def event_channels_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event the channel used in reports, along with the number of the matching rule."""
    events = with_channels(
        raw_events(spark, data_dir), channel=clean_channel, rule_no=clean_channel_step
    )
    return events.select("pkey", "ts", "channel", "rule_no")
