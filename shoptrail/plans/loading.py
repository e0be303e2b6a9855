"""Ingestion jobs that load CSV extracts and raw landing data into typed, keyed and validated event tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    isnull,
    lit,
    to_date,
    unix_date,
)

from shoptrail.functions.times import to_utc
from shoptrail.operators import ingest
from shoptrail.operators.keys import join_lookup, split_by_key_conflicts
from shoptrail.operators.quality import with_rule_violations
from shoptrail.operators.validation import ValidationRules
from shoptrail.plans.intake import load_new_rows
from shoptrail.plans.warehouse import Warehouse
from shoptrail.session import run_concurrently
from shoptrail.sources.archive import parse_extract_date, parse_extract_path
from shoptrail.sources.csv_files import (
    CsvRecords,
    CsvTable,
    header_column,
    to_literal_path,
    read_csv_files,
    make_unique_name,
)
from shoptrail.sources.feeds import Feed, compute_fingerprint
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table


def long_records(records: CsvRecords) -> DataFrame:
    """Return the malformed records that have too many fields, with their extract path."""
    return records.too_long.withColumn(
        "file_path", parse_extract_path(col(records.source))
    )


def parse_extract_events(records: CsvRecords) -> DataFrame:
    """Parse the accepted records into typed events, with their extract path."""
    file_path = parse_extract_path(col(records.source)).alias("file_path")
    return ingest.typed_events(
        records.accepted.select(file_path, *ingest.event_text_columns(records.accepted))
    )


def combine_extracts(
    spark: SparkSession, paths: Sequence[str], target_path: str, quarantine: Table
) -> CsvTable:
    """Union daily extracts by column name into a CSV dataset at `target_path`, partitioned by month."""
    records = read_csv_files(spark, paths)
    missing_headers = [
        header
        for header in ingest.CSV_HEADER_BY_COLUMN.values()
        if header not in records.accepted.columns
    ]
    month_column = make_unique_name("extract_month", records.accepted.columns)
    combined = (
        records.accepted.withColumns(
            {header: lit(None).cast("string") for header in missing_headers}
        )
        .withColumn(
            month_column,
            date_format(parse_extract_date(col(records.source)), "yyyy-MM"),
        )
        .drop(records.source)
    )
    monthly_table = CsvTable(spark, target_path, combined.schema, [month_column])
    run_concurrently(
        spark,
        lambda: monthly_table.replace(combined),
        lambda: quarantine.replace(long_records(records)),
    )
    return monthly_table


def _build_landing_rows(records: CsvRecords) -> DataFrame:
    """Select one string column per header, filling nulls with ''. With no headers, select only the source file."""
    column_names = [
        name for name in records.accepted.columns if name != records.source
    ] or [records.source]
    return records.accepted.select(
        *(coalesce(header_column(name), lit("")).alias(name) for name in column_names)
    )


def load_landing_table(paths: Sequence[str], landing: Table, quarantine: Table) -> None:
    """Overwrite `landing` from CSV files of any schema, with one string column per header and '' for missing values."""
    records = read_csv_files(landing.spark, paths, null_tokens=())
    run_concurrently(
        landing.spark,
        lambda: landing.replace(_build_landing_rows(records)),
        lambda: quarantine.replace(long_records(records)),
    )


def load_extracts(
    paths: Sequence[str], events: Table, quarantine: Table, now: datetime, label: str
) -> None:
    """Append typed events from new, keyless CSV extracts, with a stable surrogate key and `now` as `loaded_at`.

    `label` identifies the delivery and makes the load idempotent. Existing events are read only for the
    dates present in the delivery.
    """
    records = read_csv_files(events.spark, paths)
    incoming = parse_extract_events(records)
    existing = None
    if events.exists() and not events.has(label):
        affected_days = [
            day
            for (day,) in incoming.select(unix_date("event_date")).distinct().collect()
        ]
        existing = events.read().filter(
            unix_date("event_date").isin(affected_days) | isnull("event_date")
        )
    keyed = ingest.assign_keys(incoming, existing).withColumn(
        "loaded_at", lit(to_utc(now))
    )
    run_concurrently(
        events.spark,
        lambda: events.append(keyed, label),
        lambda: quarantine.append(long_records(records), label),
    )


def load_new_extracts(files: DataFrame, warehouse: Warehouse, now: datetime) -> None:
    """Load each listed file exactly once, skipping files that are already in the warehouse.

    New files are first recorded as a delivery, so a retry loads the same files under the same label.
    """
    manifest = warehouse.delivered_files
    new_files = files.subtract(manifest.read())
    if not new_files.isEmpty():
        manifest.append(new_files, f"delivery-{len(manifest.labels())}")
    loaded_labels = set(warehouse.events.labels()) & set(
        warehouse.long_records.labels()
    )
    for label in manifest.labels():
        if label not in loaded_labels:
            paths = [
                to_literal_path(uri)
                for (uri,) in manifest.written_under(label).collect()
            ]
            load_extracts(paths, warehouse.events, warehouse.long_records, now, label)


def append_new_events(
    batch: DataFrame,
    events: Table,
    quarantine: Table,
    order: Sequence[str],
    label: str,
    existing_keys: DataFrame | None = None,
    **audit_columns: Column,
) -> None:
    """Append the first row by `order` for each new key to `events`, and all other rows to `quarantine`.

    `label` identifies the batch and makes the append idempotent, even after a failure between the two writes.
    If given, `existing_keys` replaces the stored events in the key lookup. `audit_columns` are added to accepted rows.
    """
    if events.has(label) and quarantine.has(label):
        return
    batch = batch.select("pkey", *order)
    unique_rows = batch.limit(0)
    known_key_rows = batch.limit(0)
    candidate_flag = None
    if events.exists():
        existing_keys = (
            events.read_without(label) if existing_keys is None else existing_keys
        )
        unique_rows, candidates, known_keys = split_by_key_conflicts(
            batch, existing_keys, "pkey"
        )
        known_key_rows = join_lookup(candidates, known_keys, ["pkey"], "left_semi")
        batch = join_lookup(candidates, known_keys, ["pkey"], "left_anti")
        candidate_flag = lit(True)
    accepted, rejected = ingest.deduplicate_by_key(batch, order, candidate_flag)
    accepted = accepted.unionByName(unique_rows).withColumns(
        {"event_date": to_date("ts"), **audit_columns}
    )
    rejected = rejected.unionByName(
        known_key_rows.withColumn("reason", lit("known_key"))
    )
    run_concurrently(
        events.spark,
        lambda: events.append_batch(accepted, label),
        lambda: quarantine.append_batch(rejected, label),
    )


def split_received_by_key(
    feed: Feed, accepted_table: Table, rejected_table: Table
) -> None:
    """Overwrite `accepted_table` with the earliest arrival per key, and `rejected_table` with all other rows.

    Does nothing if the feed is unchanged. Otherwise all rows are deduplicated again, because a new row may have
    an earlier arrival time than the one previously accepted for its key.
    """
    label = f"input-{feed.version}"
    if not (accepted_table.has(label) and rejected_table.has(label)):
        accepted, rejected = ingest.deduplicate_by_key(feed.rows, ingest.ARRIVAL_ORDER)
        run_concurrently(
            accepted_table.spark,
            lambda: accepted_table.replace(accepted, label),
            lambda: rejected_table.replace(rejected, label),
        )


def load_from_landing(landing_feed: Feed, events: Table, quarantine: Table) -> None:
    """Cast the not yet loaded rows of an all-string landing table, and append each to `events` or `quarantine`."""

    def write_batch(batch: DataFrame, label: str) -> None:
        append_new_events(batch, events, quarantine, ingest.EVENT_TIME_ORDER, label)

    load_new_rows(
        landing_feed,
        [events, quarantine],
        write_batch,
        lambda df: ingest.typed_events(df).drop("event_date"),
    )


def load_keyed_delivery(paths: Sequence[str], warehouse: Warehouse) -> None:
    """Land one delivery of CSV files that include their own key as text, and append its events with its number.

    Stored events are immutable, so rows with an existing or missing key are quarantined. A delivery is identified
    by a fingerprint of its records, so reloading them is a no-op, even from different files.
    """
    records = read_csv_files(warehouse.spark, paths, null_tokens=())
    landing_rows = _build_landing_rows(records)
    landing = warehouse.delivered_text
    label = f"delivery-{compute_fingerprint(landing_rows)}-{compute_fingerprint(records.too_long.select('record_text'))}"
    run_concurrently(
        warehouse.spark,
        lambda: landing.append(landing_rows, label),
        lambda: warehouse.long_landing_records.append(long_records(records), label),
    )
    typed_rows = ingest.typed_events(ingest.landed_events(landing.written_under(label)))
    delivery_number = lit(landing.labels().index(label) + 1)
    append_new_events(
        typed_rows,
        warehouse.delivered_events,
        warehouse.rejected_deliveries,
        ingest.EVENT_TIME_ORDER,
        label,
        delivery=delivery_number,
    )


def quarantine_invalid_events(
    events: DataFrame,
    clean_table: Table,
    quarantine: Table,
    now: datetime,
    rules: ValidationRules = ValidationRules(),
) -> None:
    """Write events that pass all row-level rules to `clean_table`, and the rest, with reasons, to `quarantine`."""
    checked = with_rule_violations(events, now, rules)
    is_valid = col("reasons") == ""
    run_concurrently(
        clean_table.spark,
        lambda: clean_table.replace(checked.filter(is_valid)),
        lambda: quarantine.replace(checked.filter(~is_valid)),
    )
