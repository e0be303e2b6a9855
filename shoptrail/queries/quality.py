"""Data quality queries: drill down into validation findings by row, client and day."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import CLIENT_COLUMN, unified_client
from shoptrail.operators import quality
from shoptrail.operators.validation import ValidationRules
from shoptrail.plans.cleaning import reconcile_row_counts, build_clean_marts
from shoptrail.plans.loading import quarantine_invalid_events
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries import NOW
from shoptrail.queries.inputs import load_staged_events
from shoptrail.sources.datasets import raw_events


def quarantine_bad_events(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    root: str | None = None,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Split events into clean and quarantine tables, and return the invalid events with all their failure reasons."""
    warehouse = Warehouse(spark, root)
    quarantine_invalid_events(
        raw_events(spark, data_dir), warehouse.clean, warehouse.quarantine, now, rules
    )
    client_col = unified_client().alias(CLIENT_COLUMN)
    return warehouse.quarantine.read().select(
        "pkey", client_col, "ts", "event_name", "event_data", "reasons"
    )


def deduplicate_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate double-fired and redelivered events, keeping the first arrival of each, and write the result."""
    table = Warehouse(spark, root).deduplicated
    table.replace(quality.deduplicate(raw_events(spark, data_dir)))
    return table.read()


def clean_events_to_marts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    root: str | None = None,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Build session and attribution marts without rejected, duplicate, invalid or bot events, and reconcile daily row counts."""
    warehouse = Warehouse(spark, root)
    events = raw_events(spark, data_dir)
    build_clean_marts(events, warehouse, now, rules)
    return reconcile_row_counts(events, warehouse)


def quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid values and bots per load date to identify when the feed changed."""
    return quality.compute_quality_counts_by_load_day(raw_events(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types per event name, including when each was first seen."""
    return quality.profile_payload_keys(raw_events(spark, data_dir))


def revenue_anomalies_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag zero-revenue days and drops in daily revenue per device to locate a broken checkout tag."""
    return quality.compute_daily_revenue_by_device(load_staged_events(spark, data_dir))


def suspect_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients flagged by the client-level validation checks."""
    return quality.find_suspect_clients(raw_events(spark, data_dir))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that arrived immediately after an event from the same client with a later timestamp."""
    return quality.out_of_order_arrivals(raw_events(spark, data_dir))


def late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily impact of late-arriving events that missed their day's run."""
    return quality.compute_late_event_impact(raw_events(spark, data_dir))


def bot_agent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and revenue per self-identified bot, and flag the bots that the health log does not detect."""
    return quality.build_bot_agent_report(raw_events(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transactions and any conflicts in their amount, client or date."""
    return quality.find_duplicate_transactions(load_staged_events(spark, data_dir))
