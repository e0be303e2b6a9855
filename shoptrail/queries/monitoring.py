"""Monitoring queries: the health log, its dashboard, and the end-to-end pipeline runs that populate it."""

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.functions.times import DAY, day_range, on_days, to_utc
from shoptrail.operators import audits, monitoring
from shoptrail.operators.attribution import attributable_purchases
from shoptrail.operators.staging import label_events
from shoptrail.operators.validation import ValidationRules
from shoptrail.plans.daily import (
    get_processing_date,
    table_as_feed,
    run_and_report,
    run_daily,
    run_initial_load,
    build_run_summary,
)
from shoptrail.plans.refreshing import log_health
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries import FIRST_DAY, LAST_DAY, NOW
from shoptrail.queries.inputs import (
    prepare_extract_folders,
    load_staged_events,
    get_seeded_warehouse,
)
from shoptrail.sources.datasets import raw_events, read_feed


def health_daily_upsert(
    spark: SparkSession, data_dir: str, now: datetime = NOW, root: str | None = None
) -> DataFrame:
    """Compute the previous day's volume, freshness, bot and revenue metrics, and upsert them into the health log."""
    warehouse = get_seeded_warehouse(spark, data_dir, root)
    log_health(
        warehouse.health,
        load_staged_events(spark, data_dir),
        warehouse.attribution.read(),
        [get_processing_date(now)],
        now,
    )
    return warehouse.health.read()


def health_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    root: str | None = None,
) -> DataFrame:
    """Recompute health metrics for a date range from the events and upsert them into the health log."""
    health_table = get_seeded_warehouse(spark, data_dir, root).health
    staged_events = load_staged_events(spark, data_dir)
    days = day_range(first_day, last_day)
    log_health(
        health_table,
        staged_events,
        attributable_purchases(staged_events.filter(on_days(days))),
        days,
    )
    return health_table.read()


def health_dashboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest 30 days of the health log under `root`, falling back to the seed data."""
    return monitoring.dashboard(
        get_seeded_warehouse(spark, data_dir, root).health.read()
    )


def reconciliation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily difference between raw and attributed revenue by cause."""
    return monitoring.reconciliation_breakdown(load_staged_events(spark, data_dir))


def revenue_against_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily reported revenue with basket totals to quantify revenue missed by a broken checkout tag."""
    return audits.reconcile_basket_revenue(load_staged_events(spark, data_dir))


def attribution_drift(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    root: str | None = None,
) -> DataFrame:
    """List transactions that are missing, incorrect or orphaned (no matching purchase) in the attribution table."""
    stored_attribution = get_seeded_warehouse(spark, data_dir, root).attribution.read()
    return audits.attribution_drift(
        stored_attribution,
        load_staged_events(spark, data_dir),
        day_range(first_day, last_day),
    )


def run_time_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and revenue that the daily run would miss at different start times."""
    return audits.run_time_sensitivity(label_events(raw_events(spark, data_dir)))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    root: str | None = None,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Run the full daily pipeline on the tables under `root` and return a one-row summary.

    Missing tables are seeded from the datasets in `data_dir`.
    """
    warehouse = get_seeded_warehouse(spark, data_dir, root)
    run_daily(read_feed(spark, data_dir, "raw_events"), warehouse, now, rules)
    return build_run_summary(warehouse, get_processing_date(now))


def daily_runs_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    root: str | None = None,
    rules: ValidationRules = ValidationRules(),
    runs: int = 3,
    database: str | None = None,
) -> DataFrame:
    """Replay the most recent daily runs up to `now` and return a dashboard snapshot for each.

    Each run sees the events loaded by its run time, except the last, which sees all events. The live tables are
    published as views in `database`, whose default name is derived from the root path. Each root supports a single
    replay; use `daily_run` for subsequent runs.
    """
    warehouse = get_seeded_warehouse(spark, data_dir, root)
    events = read_feed(spark, data_dir, "raw_events")
    database = (
        database
        or f"shoptrail_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"
    )
    run_times = [to_utc(now) - days_ago * DAY for days_ago in reversed(range(runs))]
    labels = [
        f"input-{events.version}.{run_time:%Y%m%dT%H%M%S}-of-{run_times[-1].date()}"
        for run_time in run_times
    ]
    if warehouse.received.labels() != labels[: len(warehouse.received.labels())]:
        raise ValueError(
            f"{warehouse.root} holds a replay of other events or runs; carry it on with daily_run"
        )
    already_ingested = lit(False)
    for run_time, label in zip(run_times, labels):
        has_arrived = (
            lit(True) if run_time == run_times[-1] else col("loaded_at") <= run_time
        )
        warehouse.received.append(
            events.rows.filter(has_arrived & ~already_ingested), label
        )
        if label == warehouse.received.labels()[-1]:
            run_and_report(
                table_as_feed(warehouse.received), warehouse, database, run_time, rules
            )
        already_ingested = has_arrived
    return warehouse.run_reports.read()


def extracts_to_health_log(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the initial load of an empty warehouse from the daily CSV extracts and return its daily health log."""
    warehouse = Warehouse(spark, root)
    run_initial_load(prepare_extract_folders(data_dir, warehouse), warehouse)
    return warehouse.health.read()
