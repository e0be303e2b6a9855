"""Streaming sources and the abstractions shared by the streaming jobs.

A job is built from a stream and started by its caller, who chooses the checkpoint and the trigger.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.functions.times import DAY
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from shoptrail.session import overriding

# Maximum difference between event time and arrival time that the event-time jobs accept.
MAX_CLOCK_SKEW = DAY


@dataclass(frozen=True)
class StreamingJob:
    """Calls `step` with each micro-batch of `stream` and a commit label that makes retries idempotent.

    Labels are derived from the checkpoint's batch ids, so a new checkpoint needs new tables. For an
    aggregated stream, each batch contains the updated rows. `settings` apply only to this job.
    """

    stream: DataFrame
    step: Callable[[DataFrame, str], None]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, checkpoint: str, **trigger: str | bool) -> StreamingQuery:
        """Start the job, or resume it from `checkpoint`, with the given Spark trigger."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._run_step
        )
        with overriding(self.stream.sparkSession, self.settings):
            return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start(
                checkpointLocation=checkpoint
            )

    def drain(self, checkpoint: str) -> None:
        """Process all available data, then stop."""
        self.start(checkpoint, availableNow=True).awaitTermination()

    def _run_step(self, batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, where Spark may have disabled adaptive query execution.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        self.step(batch_df, f"batch-{batch_id}")


class LiveTable(Protocol):
    """A table under `path` that a streaming job updates incrementally from the `INPUT` columns of raw events."""

    INPUT: tuple[str, ...]
    HAS_WATERMARK: bool

    def __init__(self, spark: SparkSession, path: str): ...

    def follow(self, event_stream: DataFrame) -> StreamingJob:
        """Build the streaming job that updates the table."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""


def read_event_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw events from the Parquet files under `input_dir`, including subdirectories."""
    return spark.readStream.schema(RECEIVED_EVENTS_SCHEMA).parquet(
        input_dir, recursiveFileLookup=True
    )


def read_file_path_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the `file_path` of each file under `input_dir`, including subdirectories, without opening the files."""
    files_df = spark.readStream.load(
        input_dir,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length long, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_batch,
        # By default, Spark ignores files last modified more than a week before the newest one.
        maxFileAge="36500d",
    )
    return files_df.select("_metadata.file_path")


def is_within_clock_skew(max_skew: timedelta = MAX_CLOCK_SKEW) -> Column:
    """Check that a labelled event has a client and an event time within `max_skew` of its arrival. Never null."""
    is_within_skew = col("ts").between(
        col("loaded_at") - max_skew, col("loaded_at") + max_skew
    )
    return isnotnull(CLIENT_COLUMN) & isnotnull("ts") & is_within_skew
