"""Streaming queries: replay stored data in several batches, restarting the stream for each batch.

`root` also holds the job's input directory and checkpoint, so it must not be shared between jobs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.warehouse import Warehouse
from shoptrail.sources.datasets import read_dataset, read_feed
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.streaming import loading
from shoptrail.streaming.arrivals import LiveTable
from shoptrail.streaming.attribution import LiveAttribution
from shoptrail.streaming.monitors import ClientBursts, DailyHealth, QualityAlerts
from shoptrail.streaming.replay import replay_events, replay_extracts
from shoptrail.streaming.visits import AbandonedCheckouts, LiveSessions


def _replay_and_read(
    live_table: type[LiveTable], spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    root = root or new_scratch_path(spark, "stream")
    table = live_table(spark, f"{root}/live")
    replay_events(
        read_feed(spark, data_dir, "raw_events"),
        table.follow,
        root,
        table.INPUT,
        table.HAS_WATERMARK,
    )
    return table.read()


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Watch a directory and ingest each new CSV extract exactly once, tolerating header drift."""
    warehouse = Warehouse(spark, root)
    job = partial(
        loading.ingest_extracts,
        events=warehouse.filed_events,
        quarantine=warehouse.long_records,
    )
    replay_extracts(
        read_dataset(spark, data_dir, "extract_records"), job, warehouse.root
    )
    return warehouse.filed_events.read()


def stream_stage_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich events as they arrive and write them to the staging table."""
    warehouse = Warehouse(spark, root)
    job = partial(loading.stage, staging=warehouse.staging)
    replay_events(read_feed(spark, data_dir, "raw_events"), job, warehouse.root)
    return warehouse.staging.read().drop("loaded_at")


def stream_enforce_key(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Keep the first event for each primary key and quarantine the rest, no matter how late they arrive."""
    warehouse = Warehouse(spark, root)
    job = partial(
        loading.enforce_key, events=warehouse.admitted, quarantine=warehouse.rejected
    )
    replay_events(read_feed(spark, data_dir, "raw_events"), job, warehouse.root)
    return warehouse.admitted.read()


def stream_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize a stream of out-of-order events."""
    return _replay_and_read(LiveSessions, spark, data_dir, root)


def stream_attribution_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert into the attribution table as purchases and late touchpoints arrive."""
    return _replay_and_read(LiveAttribution, spark, data_dir, root)


def stream_daily_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Continuously update each day's event volume, latest timestamp, raw revenue and bot share."""
    return _replay_and_read(DailyHealth, spark, data_dir, root)


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check null and bot thresholds over hourly arrival-time windows to detect a broken feed early."""
    return _replay_and_read(QualityAlerts, spark, data_dir, root)


def stream_client_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flag clients that send more than ten events in ten minutes."""
    return _replay_and_read(ClientBursts, spark, data_dir, root)


def stream_abandoned_checkouts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit checkouts that are not followed by a purchase within 30 minutes."""
    return _replay_and_read(AbandonedCheckouts, spark, data_dir, root)
