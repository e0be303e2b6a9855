"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.staging import stage_events, prepare_report_events
from shoptrail.plans.refreshing import refresh_staging
from shoptrail.plans.warehouse import Warehouse
from shoptrail.sources.archive import restore_extracts
from shoptrail.sources.datasets import raw_events, read_dataset, read_feed


def load_staged_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh and return the staging table under `root`, or stage the raw events on the fly if there is none."""
    if root and (table := Warehouse(spark, root).staging).exists():
        return refresh_staging(table, read_feed(spark, data_dir, "raw_events"))
    return stage_events(raw_events(spark, data_dir))


def traced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_report_events(raw_events(spark, data_dir))


def prepare_extract_folders(data_dir: str, warehouse: Warehouse) -> list[str]:
    """Idempotently restore archived records as daily CSV files under the warehouse root and return their folders."""
    records = read_dataset(warehouse.spark, data_dir, "extract_records")
    return restore_extracts(records, f"{warehouse.root}/daily_extracts")


def get_seeded_warehouse(
    spark: SparkSession, data_dir: str, root: str | None
) -> Warehouse:
    """Return the warehouse under `root`, seeding missing session, attribution and health tables from `data_dir`."""
    warehouse = Warehouse(spark, root)
    warehouse.sessions.starts_from = read_dataset(spark, data_dir, "stored_sessions")
    warehouse.attribution.starts_from = read_dataset(
        spark, data_dir, "stored_attribution"
    )
    warehouse.health.starts_from = read_dataset(spark, data_dir, "health_log")
    return warehouse
