"""Ingestion queries: load CSV extracts and untyped landing data into typed events, deduplicated by key."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import ingest
from shoptrail.plans import loading
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries import NOW
from shoptrail.queries.inputs import prepare_extract_folders
from shoptrail.sources.csv_files import CsvTable, list_files
from shoptrail.sources.datasets import read_dataset, read_feed


def _combine_extracts(data_dir: str, warehouse: Warehouse) -> CsvTable:
    extract_folders = prepare_extract_folders(data_dir, warehouse)
    return loading.combine_extracts(
        warehouse.spark,
        extract_folders,
        f"{warehouse.root}/monthly_extracts",
        warehouse.long_records,
    )


def combine_daily_extracts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Union the daily CSV extracts by column name into one CSV dataset per month.

    Headers drift from day to day, so a positional union would put values in the wrong columns. Records
    with more fields than their header are quarantined along with their source file name.
    """
    monthly_extracts = _combine_extracts(data_dir, Warehouse(spark, root))
    records = monthly_extracts.read()
    return records.select(
        records[monthly_extracts.partition_by[0]].alias("extract_month"),
        *ingest.event_text_columns(records),
    )


def load_text_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the monthly CSV files into a landing table of string columns named after the CSV headers.

    Types are not inferred, so no value is lost before validation. Missing values are empty strings.
    """
    warehouse = Warehouse(spark, root)
    loading.load_landing_table(
        _combine_extracts(data_dir, warehouse).folders(),
        warehouse.landing,
        warehouse.long_landing_records,
    )
    records = warehouse.landing.read()
    return records.select(*ingest.event_text_columns(records, absent=""))


def load_raw_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the landing table into typed events, deduplicated by key and partitioned by event date.

    The earliest row for each key is kept. Duplicates and rows without a key are quarantined.
    """
    warehouse = Warehouse(spark, root)
    landing_feed = read_feed(spark, data_dir, "landed_events")
    loading.load_from_landing(
        landing_feed, warehouse.typed_events, warehouse.rejected_landing
    )
    return warehouse.typed_events.read()


def extracts_to_keyed_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load CSV extracts that have no primary key as typed events, deriving a surrogate key from each row's content."""
    warehouse = Warehouse(spark, root)
    loading.load_new_extracts(
        list_files(spark, prepare_extract_folders(data_dir, warehouse)), warehouse, NOW
    )
    return warehouse.events.read().drop("loaded_at")


def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each extract for schema drift (added, dropped or reordered columns) and malformed records."""
    return ingest.detect_header_drift(read_dataset(spark, data_dir, "extract_records"))


def rejected_key_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enforce the primary key and return the rejected rows, classified as missing a key, redelivered or conflicting."""
    warehouse = Warehouse(spark, root)
    loading.split_received_by_key(
        read_feed(spark, data_dir, "raw_events"), warehouse.admitted, warehouse.rejected
    )
    return warehouse.rejected.read()
