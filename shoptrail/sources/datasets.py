"""Read the Parquet datasets in a data directory with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.session import configure
from shoptrail.sources.feeds import Feed

DATASETS = {
    "raw_events": schemas.RECEIVED_EVENTS_SCHEMA,
    "extract_records": schemas.EXTRACT_RECORDS_SCHEMA,
    "landed_events": schemas.LANDED_EVENTS_SCHEMA,
    "stored_sessions": schemas.STORED_SESSIONS_SCHEMA,
    "stored_attribution": schemas.STORED_ATTRIBUTION_SCHEMA,
    "health_log": schemas.HEALTH_LOG_SCHEMA,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return (
        configure(spark)
        .read.schema(DATASETS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    """Read a dataset as a `Feed`, so incremental jobs can distinguish new files from those already loaded."""
    return Feed.at(configure(spark), [f"{data_dir}/{name}.parquet"], DATASETS[name])


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events as received, before any key constraints are enforced."""
    return read_dataset(spark, data_dir, "raw_events")
