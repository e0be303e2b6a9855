"""Test the daily job and the initial load, including the CLI and crash recovery."""

import csv
from datetime import date

import pytest

from shoptrail.cli import main
from shoptrail.functions.times import RUN_DELAY, day_range, start_of_day
from shoptrail.plans.daily import table_as_feed, run_daily, run_initial_load
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries.catalog import QUERIES
from shoptrail.queries.monitoring import daily_run
from tests.builders import make_edge_case_events
from tests.comparing import assert_same_rows
from tests.stopping import run_with_crashes

DAYS = day_range(date(2025, 3, 1), date(2025, 3, 3))


def write_extracts(output_dir, assign_day):
    """Write one CSV per day in `DAYS` with the edge-case events `assign_day` maps to it, and return the paths."""
    events = [
        row | {"timestamp": row["ts"], "clientId": row.get("clientid")}
        for row in make_edge_case_events(2000)
    ]
    header = [
        "client_id",
        "clientId",
        "timestamp",
        "event_name",
        "event_data",
        "page_url",
        "user_agent",
    ]
    paths = [f"{output_dir}/events_{day:%Y%m%d}.csv" for day in DAYS]
    for day, path in zip(DAYS, paths):
        with open(path, "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, header, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(
                row for i, row in enumerate(events) if assign_day(i, row) == day
            )
    return paths


def test_initial_load_with_crashes_matches_daily_runs(spark, tmp_path):
    extracts = write_extracts(tmp_path, lambda i, _: DAYS[i % len(DAYS)])
    initial_tables = Warehouse(spark, f"{tmp_path}/at-once")
    daily_tables = Warehouse(spark, f"{tmp_path}/by-day")
    assert run_with_crashes(lambda: run_initial_load(extracts, initial_tables)) == 8
    for day in DAYS:
        run_daily(
            table_as_feed(initial_tables.events),
            daily_tables,
            start_of_day(day) + RUN_DELAY,
        )
    for name in ("findings", "sessions", "attribution", "health", "dashboard"):
        assert_same_rows(
            getattr(initial_tables, name).read(), getattr(daily_tables, name).read()
        )


def test_cli_loads_history_then_new_day(spark, tmp_path, capsys):
    *history, latest = write_extracts(
        tmp_path, lambda _, row: row["ts"] and row["ts"].date()
    )
    main(["first-load", f"{tmp_path}/tables", *history])
    main(
        [
            "daily",
            f"{tmp_path}/tables",
            "--extracts",
            *history,
            latest,
            "--now",
            "2025-03-04 06:00",
            "--keep-history",
        ]
    )
    assert "Orphan checkouts" in capsys.readouterr().out
    tables = Warehouse(spark, f"{tmp_path}/tables")
    health_rows = (
        tables.health.read().select("monitor_date", "raw_event_count").collect()
    )
    assert sorted(day for day, _ in health_rows) == DAYS
    assert_same_rows(health_rows, tables.events.read().groupBy("event_date").count())


def test_extract_without_date_in_filename_raises(spark, tmp_path):
    (tmp_path / "events.csv").write_text("client_id\na\n")
    with pytest.raises(ValueError, match="day in its name"):
        run_initial_load(
            [f"{tmp_path}/events.csv"], Warehouse(spark, f"{tmp_path}/tables")
        )


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "health_dashboard", small_data, "--output", f"{tmp_path}/dashboard"])
    assert spark.read.parquet(f"{tmp_path}/dashboard").count() == 30


def test_reports_reflect_table_updates(spark, small_data, tmp_path):
    def run_query(name, **options):
        return QUERIES[name](spark, small_data, root=str(tmp_path), **options)

    run_query("health_daily_upsert", now=start_of_day(date(2025, 4, 2)))
    assert run_query("health_dashboard").first().monitor_date == date(2025, 4, 1)
    run_query("sessions_daily_refresh")
    assert {
        row.last_updated_date for row in run_query("sessions_stale_preview").collect()
    } == {date(2025, 3, 9)}
    drift_count = run_query("attribution_drift").count()
    run_query("attribution_catch_up")
    assert run_query("attribution_drift").count() < drift_count
