"""Data quality queries: run all checks with default or custom rules, or one group of checks at a time."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import STANDARD_EVENTS
from shoptrail.functions.times import DAY
from shoptrail.operators.validation import ValidationRules, validate_events
from shoptrail.queries import NOW
from shoptrail.sources.datasets import raw_events

STRICT_RULES = ValidationRules(
    expected_event_names=(*STANDARD_EVENTS, "product_viewed", "search_submitted"),
    revenue_threshold=50,
    bot_regex="bot[/ ]|crawler|spider|ahrefs|^$",
    max_null_client_share=0.02,
    max_revenue_drop=0.2,
    large_gap=2 * DAY,
    max_events_per_client=25,
)
ONE_YEAR_LATER = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _run_checks(spark: SparkSession, data_dir: str, *checks: str) -> DataFrame:
    return validate_events(raw_events(spark, data_dir), now=NOW, only=checks)


def validate_event_data(
    spark: SparkSession,
    data_dir: str,
    rules: ValidationRules = ValidationRules(),
    now: datetime = NOW,
) -> DataFrame:
    """Run all 21 data quality checks on the raw events."""
    return validate_events(raw_events(spark, data_dir), rules, now)


def validate_with_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks with additional expected event names, stricter thresholds and a later reference time."""
    return validate_event_data(spark, data_dir, STRICT_RULES, ONE_YEAR_LATER)


def validate_keys_and_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for null keys, duplicate keys and duplicate rows."""
    return _run_checks(spark, data_dir, "null_key", "duplicate_key", "duplicate_rows")


def validate_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for columns with too many nulls."""
    return _run_checks(
        spark,
        data_dir,
        "null_timestamp",
        "null_event_name",
        "null_client",
        "null_referrer",
    )


def validate_formats_and_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for out-of-range timestamps, an excessive time span, invalid JSON and stale data."""
    return _run_checks(
        spark, data_dir, "timestamp_range", "time_span", "invalid_json", "freshness"
    )


def validate_values_and_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for unknown event names, invalid revenue and heavy bot traffic."""
    return _run_checks(
        spark, data_dir, "unknown_event_names", "invalid_revenue", "bot_traffic"
    )


def validate_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for days without positive revenue and for sharp revenue drops."""
    return _run_checks(spark, data_dir, "zero_revenue_days", "revenue_drops")


def validate_client_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for event count outliers, out-of-order events, large gaps, inconsistent user agents and orphan checkouts."""
    checks = (
        "client_outliers",
        "out_of_order",
        "large_gaps",
        "inconsistent_agents",
        "orphan_checkouts",
    )
    return _run_checks(spark, data_dir, *checks)
