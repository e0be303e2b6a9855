"""Streaming jobs for CSV ingestion, primary key enforcement and staging. None of them drops late rows."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from shoptrail.operators.ingest import ARRIVAL_ORDER
from shoptrail.operators.staging import label_events
from shoptrail.plans.loading import (
    append_new_events,
    parse_extract_events,
    long_records,
)
from shoptrail.schemas import COUNT, STRING, columns
from shoptrail.session import run_concurrently
from shoptrail.sources.csv_files import to_literal_path, read_csv_files
from shoptrail.sources.tables import Table
from shoptrail.streaming.arrivals import StreamingJob


class KeyIndex(Table):
    """An index of an event table's keys, in small row groups sorted by hash bucket (`slot`) for data skipping."""

    SLOTS = 2**16

    def __init__(self, events: Table):
        schema = columns(slot=COUNT, pkey=STRING)
        super().__init__(
            events.spark, f"{events.path}_keys", schema, max_commits=events.max_commits
        )
        self._events = events

    def among(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Index any missing commits, then return the keys from commits other than `label` that the batch could duplicate."""
        skipped_labels = {label, *self.labels()}
        for missing_label in (
            commit_label
            for commit_label in self._events.labels()
            if commit_label not in skipped_labels
        ):
            self.append_batch(
                self._slotted(self._events.written_under(missing_label)), missing_label
            )
        return (
            self.read().filter(self._slot_filter(batch_df))
            if self.exists()
            else self.read()
        )

    def _slot_filter(self, batch_df: DataFrame) -> Column:
        """Build a predicate matching the batch's slots. Skip pruning if its first rows cover nearly all slots."""
        slots_df = self._slotted(batch_df).select("slot")
        sample_size = 4 * self.SLOTS
        sample_rows = slots_df.head(sample_size)
        if len(set(sample_rows)) > 0.9 * self.SLOTS:
            return lit(True)
        distinct_slots = (
            set(sample_rows)
            if len(sample_rows) < sample_size
            else slots_df.distinct().collect()
        )
        return expr(
            f"slot IN ({', '.join(str(slot) for (slot,) in distinct_slots) or 'NULL'})"
        )

    def _slotted(self, df: DataFrame) -> DataFrame:
        return df.select(pmod(xxhash64("pkey"), lit(self.SLOTS)).alias("slot"), "pkey")

    def _condensed(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange("slot")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            super()
            ._writer(df.sortWithinPartitions("slot"))
            .option("parquet.block.size", 4 * 2**20)
        )


def ingest_extracts(files: DataFrame, events: Table, quarantine: Table) -> StreamingJob:
    """Load each file from `read_file_path_stream` into the typed event table exactly once, using its own header."""

    def load_batch(batch_df: DataFrame, label: str) -> None:
        # Safe to collect: a batch holds only file paths, and the source limits how many.
        extracts = read_csv_files(
            events.spark, [to_literal_path(uri) for (uri,) in batch_df.collect()]
        )
        run_concurrently(
            events.spark,
            lambda: events.append_batch(parse_extract_events(extracts), label),
            lambda: quarantine.append_batch(long_records(extracts), label),
        )

    return StreamingJob(files, load_batch)


def enforce_key(arrivals: DataFrame, events: Table, quarantine: Table) -> StreamingJob:
    """Deduplicate by primary key, keeping the first arrival. Keys are stored in a table, so they never expire."""
    key_index = KeyIndex(events)

    def deduplicate_batch(batch_df: DataFrame, label: str) -> None:
        append_new_events(
            batch_df,
            events,
            quarantine,
            ARRIVAL_ORDER,
            label,
            key_index.among(batch_df, label),
        )

    return StreamingJob(arrivals, deduplicate_batch)


def stage(arrivals: DataFrame, staging: Table) -> StreamingJob:
    """Label each incoming event once and append it to the staging table."""
    return StreamingJob(label_events(arrivals), staging.append_batch)
