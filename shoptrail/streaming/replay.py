"""Backfill a streaming job from stored data in a few chunks, restarting the job for each chunk.

Only data missing from the job's inbox is written, so a replay can be rerun after an interruption or when new data arrives.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from shoptrail.plans.intake import load_new_rows
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from shoptrail.sources.archive import restore_extracts
from shoptrail.sources.feeds import Feed
from shoptrail.sources.tables import Table
from shoptrail.streaming.arrivals import (
    StreamingJob,
    read_event_stream,
    read_file_path_stream,
)

JobBuilder = Callable[[DataFrame], StreamingJob]


class _Inbox(Table):
    """A replay's input table. Each chunk is one time range written by few tasks, so small row groups parallelize reads."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).option("parquet.block.size", 8 * 2**20)


def _split_range(low: int, high: int, num_ranges: int) -> list[tuple[int, int]]:
    """Split the integers from `low` to `high` evenly into inclusive ranges."""
    boundaries = sorted(
        {low + (high + 1 - low) * i // num_ranges for i in range(num_ranges + 1)}
    )
    return [(start, end - 1) for start, end in pairwise(boundaries)]


def replay_events(
    events: Feed,
    build_job: JobBuilder,
    work_dir: str,
    columns: Sequence[str] = tuple(RECEIVED_EVENTS_SCHEMA.names),
    has_watermark: bool = False,
    num_chunks: int = 3,
) -> None:
    """Replay `columns` of stored events through a job in arrival order. `work_dir` holds the inbox and checkpoint.

    With `has_watermark`, raise ValueError if new events arrived before ones already replayed, as the job would drop them.
    """
    inbox = _Inbox(
        events.rows.sparkSession,
        f"{work_dir}/inbox",
        events.rows.select(*columns).schema,
    )
    arrival_micros = unix_micros("loaded_at")

    def replay_in_chunks(df: DataFrame, label: str) -> None:
        min_arrival, max_arrival = df.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        if (
            has_watermark
            and not inbox.read_without(label)
            .filter(arrival_micros > min_arrival)
            .isEmpty()
        ):
            raise ValueError(
                f"new events arrived before some that {work_dir} has had; replay into a new folder"
            )
        for chunk_index, bounds in enumerate(
            _split_range(min_arrival or 0, max_arrival or 0, num_chunks)
        ):
            is_in_chunk = col("loaded_at").between(
                *(timestamp_micros(lit(bound)) for bound in bounds)
            )
            inbox.append(df.filter(is_in_chunk), f"{label}.{chunk_index}")
            build_job(read_event_stream(inbox.spark, inbox.path)).drain(
                f"{work_dir}/checkpoint"
            )

    load_new_rows(events, [inbox], replay_in_chunks, lambda df: df.select(*columns))


def replay_extracts(
    records_df: DataFrame, build_job: JobBuilder, work_dir: str, num_chunks: int = 2
) -> None:
    """Replay archived extracts through a job as CSV files, in no particular order."""
    for bounds in _split_range(-(2**31), 2**31 - 1, num_chunks):
        restore_extracts(
            records_df.filter(F.hash("file_path").between(*bounds)), f"{work_dir}/inbox"
        )
        build_job(
            read_file_path_stream(records_df.sparkSession, f"{work_dir}/inbox")
        ).drain(f"{work_dir}/checkpoint")
