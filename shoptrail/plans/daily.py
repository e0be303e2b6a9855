"""The end-to-end daily job, and the initial load that backfills an empty warehouse from CSV extracts.

Every step commits under a label that identifies its run and input. Retrying the same call after a failure
runs only the missing steps and produces the same tables as an uninterrupted run.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shoptrail.functions.measures import money_sum
from shoptrail.functions.times import DAY, RUN_DELAY, start_of_day, to_utc
from shoptrail.operators.attribution import (
    initial_insert_rows,
    build_attribution,
    upsert_attribution,
)
from shoptrail.operators.monitoring import dashboard
from shoptrail.operators.session_refresh import (
    build_session_replacements,
    find_stale_sessions,
)
from shoptrail.operators.staging import label_events
from shoptrail.operators.validation import ValidationRules, validate_events
from shoptrail.plans import refreshing
from shoptrail.plans.loading import load_new_extracts
from shoptrail.plans.publishing import publish_views
from shoptrail.plans.warehouse import Warehouse
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from shoptrail.session import run_concurrently
from shoptrail.sources.archive import parse_extract_date
from shoptrail.sources.csv_files import list_files
from shoptrail.sources.feeds import Feed
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table, step_of

_INITIAL_LOAD_LABEL = "first-load"


def get_processing_date(now: datetime) -> date:
    """Return the date processed by a run at `now`: the previous day in UTC."""
    return to_utc(now).date() - DAY


def table_as_feed(table: Table) -> Feed:
    """Wrap a warehouse table as the input feed for a daily run."""
    return Feed.at(
        table.spark, table.folders(), RECEIVED_EVENTS_SCHEMA, recursiveFileLookup=True
    )


def _write_findings(
    table: Table, events: DataFrame, rules: ValidationRules, now: datetime, label: str
) -> None:
    if not table.has(label):
        table.replace(validate_events(events, rules, now), label)


def run_daily(
    events: Feed,
    warehouse: Warehouse,
    now: datetime,
    rules: ValidationRules = ValidationRules(),
    keep_history: bool = False,
) -> None:
    """Validate and stage the received events, refresh yesterday's sessions and attribution, then log health metrics.

    Validation findings never fail the run. Without `keep_history`, only yesterday's sessions are retained for active
    clients. Health metrics are computed from the received events, so that downstream data loss is visible.

    Rerunning the latest date reprocesses it if new events have arrived. Rerunning an earlier date only stages
    the new events.
    """
    processing_date = get_processing_date(now)
    label = f"day-{processing_date}.{events.version}"
    completed_steps = list(map(step_of, warehouse.health.labels()))
    if step_of(label) in completed_steps and step_of(label) != completed_steps[-1]:
        refreshing.refresh_staging(warehouse.staging, events)
        return

    def refresh_sessions(staged: DataFrame) -> None:
        if keep_history:
            refreshing.extend_sessions(
                warehouse.sessions, staged, processing_date, processing_date, label
            )
        else:
            refreshing.replace_client_sessions(
                warehouse.sessions, staged, [processing_date], events.version
            )

    def refresh_tables() -> None:
        staged = refreshing.refresh_staging(warehouse.staging, events)
        run_concurrently(
            warehouse.spark,
            lambda: refresh_sessions(staged),
            lambda: refreshing.refresh_attribution(
                warehouse.attribution, staged, [processing_date], label
            ),
        )
        refreshing.log_health(
            warehouse.health,
            label_events(events.rows),
            warehouse.attribution.read(),
            [processing_date],
            now,
            label,
        )
        warehouse.dashboard.replace(dashboard(warehouse.health.read()), label)

    run_concurrently(
        warehouse.spark,
        lambda: _write_findings(warehouse.findings, events.rows, rules, now, label),
        refresh_tables,
    )


def run_and_report(
    events: Feed,
    warehouse: Warehouse,
    database: str,
    now: datetime,
    rules: ValidationRules = ValidationRules(),
) -> None:
    """Run the daily job, publish its tables as views in `database`, and append a report on them to `run_reports`.

    The report contains the dashboard and table row counts after the run, and the stale session count before it.
    """
    run_date = lit(to_utc(now).date()).alias("run_date")
    label = f"run-{to_utc(now).date()}"

    def read_view(name: str) -> DataFrame:
        return warehouse.spark.table(f"`{database}`.{name}")

    if not warehouse.run_previews.has(label):
        refreshing.refresh_staging(warehouse.staging, events)
        publish_views(warehouse, database, ["staging", "sessions"])
        stale_sessions = find_stale_sessions(
            read_view("sessions"), read_view("staging"), get_processing_date(now)
        )
        warehouse.run_previews.append(
            stale_sessions.agg(run_date, count("*").alias("stale_sessions")), label
        )
    run_daily(events, warehouse, now, rules)
    publish_views(warehouse, database)

    row_counts = {
        "staged_rows": read_view("staging").agg(count("*")).scalar(),
        "session_rows": warehouse.sessions.row_count().scalar(),
        "attribution_rows": warehouse.attribution.row_count().scalar(),
    }
    report = (
        dashboard(read_view("health")).select(run_date, "*").withColumns(row_counts)
    )
    warehouse.run_reports.append(
        report.join(warehouse.run_previews.read(), "run_date"), label
    )


def load_and_run_daily(
    paths: Sequence[str],
    warehouse: Warehouse,
    now: datetime,
    rules: ValidationRules = ValidationRules(),
    keep_history: bool = False,
) -> None:
    """Load any new CSV extracts under `paths`, then run the daily job on the warehouse's events table."""
    load_new_extracts(list_files(warehouse.spark, paths), warehouse, now)
    run_daily(table_as_feed(warehouse.events), warehouse, now, rules, keep_history)


def build_run_summary(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the health row for `day`, with table row counts and total session revenue."""
    tables_to_count = {
        "finding_rows": warehouse.findings,
        "session_rows": warehouse.sessions,
        "attribution_rows": warehouse.attribution,
        "health_rows": warehouse.health,
    }
    totals = {
        name: table.read().agg(count("*")).scalar()
        for name, table in tables_to_count.items()
    }
    totals["total_session_revenue"] = (
        warehouse.sessions.read().agg(money_sum("session_revenue")).scalar()
    )
    return (
        warehouse.health.read().filter(col("monitor_date") == day).withColumns(totals)
    )


def _parse_extract_dates(files: DataFrame) -> list[date]:
    """Return the sorted, distinct extract dates, parsed from the file names."""
    days = {
        day
        for (day,) in files.select(parse_extract_date(col("uri"))).distinct().collect()
    }
    if None in days:
        raise ValueError(
            "every extract needs its day in its name, like events_20250223.csv"
        )
    return sorted(days)


def run_initial_load(
    paths: Sequence[str],
    warehouse: Warehouse,
    rules: ValidationRules = ValidationRules(),
) -> None:
    """Load CSV extracts and backfill the empty tables as if the daily job had run for each extract date.

    All dates are processed in one batch, so the cost does not grow with the number of dates. Rerunning with more
    extracts rebuilds the tables from the loaded events, unless the daily job has run on them since.
    """
    files = list_files(warehouse.spark, paths).union(warehouse.delivered_files.read())
    days = _parse_extract_dates(files)
    if not days:
        return
    if set(map(step_of, warehouse.health.labels())) - {_INITIAL_LOAD_LABEL}:
        raise ValueError(
            f"{warehouse.root} is past its first load; bring new extracts in with the daily job"
        )
    last_run_time = start_of_day(days[-1]) + RUN_DELAY
    load_new_extracts(files, warehouse, last_run_time)
    version = f"deliveries-{len(warehouse.delivered_files.labels())}"
    label = f"{_INITIAL_LOAD_LABEL}.{version}"
    events = warehouse.events.read()
    staged = label_events(events)
    sessions = build_session_replacements(
        warehouse.sessions.read().limit(0), staged, days
    ).rows

    def write_attribution_and_health() -> None:
        if not warehouse.health.has(label):
            attribution = materialize(build_attribution(staged, days), "attributed")
            empty_target = warehouse.attribution.read().limit(0)
            warehouse.attribution.replace(
                upsert_attribution(empty_target, attribution, days).rows, label
            )
            refreshing.log_health(
                warehouse.health,
                staged,
                initial_insert_rows(attribution),
                days,
                label=label,
            )
        warehouse.dashboard.replace(dashboard(warehouse.health.read()), label)

    run_concurrently(
        warehouse.spark,
        lambda: _write_findings(
            warehouse.findings, events, rules, last_run_time, label
        ),
        lambda: warehouse.sessions.replace(
            sessions, f"{refreshing.format_day_range_label(days)}.{version}"
        ),
        write_attribution_and_health,
    )
