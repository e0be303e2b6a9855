"""Test the end-to-end pipelines: daily runs that publish tables, and marts built from cleaned events."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries.monitoring import daily_runs_to_dashboard
from shoptrail.queries.quality import clean_events_to_marts
from tests.builders import at, write_datasets, make_event, make_purchase
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import run_with_crashes


def test_three_daily_runs_with_crashes_and_late_events(spark, tmp_path):
    events = [
        *[make_event("a", "03-06 10:00")] * 2,
        make_purchase("a", "03-06 12:00", "t1", 10),
        make_purchase("late", "03-06 13:00", "t2", 99, loaded_at=at("03-07 06:00:01")),
        make_event("a", "03-07 10:00"),
        make_event(None, "03-07 10:00"),
        make_purchase("a", "03-08 10:00", "t1", 15),
        make_purchase("b", "03-08 11:00", "t3", 7, loaded_at=at("12-31")),
    ]
    data_dir = write_datasets(tmp_path, raw_events=events)
    root = f"{tmp_path}/root"
    replay = partial(
        daily_runs_to_dashboard, spark, data_dir, root=root, database="three_runs"
    )
    assert run_with_crashes(replay) > 20

    # Per day: revenue, purchases, events, age in hours, difference and bot share. Per run: its four counts.
    health_by_day = {
        6: (10, 1, 3, 18.0, 0, 0.0),
        7: (0, 0, 2, 20.0, 0, 0.0),
        8: (7, 1, 2, 19.0, 15, 0.0),
    }
    counts_by_run = {7: (0, 3, 2, 1), 8: (2, 6, 2, 1), 9: (1, 8, 3, 2)}
    march = partial(date, 2025, 3)
    expected = [
        (march(run), march(day), *health_by_day[day], *counts_by_run[run])
        for run in counts_by_run
        for day in health_by_day
        if day < run
    ]
    assert run_with_crashes(replay) == 0
    assert_same_rows(replay(), expected)

    for name in ("staging", "sessions", "attribution", "health"):
        assert_same_rows(
            spark.newSession().table(f"three_runs.{name}"),
            getattr(Warehouse(spark, root), name).read(),
        )
    write_datasets(tmp_path, raw_events=events * 2)
    with pytest.raises(ValueError, match="replay of other events"):
        replay()


def test_each_quality_gate_receives_only_rows_passing_the_previous_gate(
    spark, tmp_path
):
    events = [
        make_purchase("a", "03-01 10:00", "t", 10, pkey="kept"),
        make_purchase(
            "a", "03-01 10:00", "t", 10.0, pkey="copy", loaded_at=at("03-02")
        ),
        make_event("a", "03-02 10:00", pkey="kept"),
        make_event("robot", "03-01 10:00", user_agent="Spider"),
        make_event("robot", "03-01 11:00", user_agent="Spider", pkey="bot"),
        make_event("robot", None, user_agent="Spider", pkey="timeless"),
    ]
    report_df = clean_events_to_marts(
        spark, write_datasets(tmp_path, raw_events=events), root=f"{tmp_path}/root"
    )
    expected = [
        (date(2025, 3, 1), 4, 1, 1, 0, 1, 1, 1, 1, 10),
        (date(2025, 3, 2), 1, 1, 0, 0, 0, 0, 0, 0, 0),
        (None, 1, 0, 0, 1, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(report_df, expected)
    removed_df = (
        Warehouse(spark, f"{tmp_path}/root")
        .removed_events.read()
        .filter("gate != 'key_rejected'")
    )
    expected_gates = [
        ("copy", "duplicates"),
        ("bot", "bot_events"),
        ("timeless", "quarantined"),
    ]
    assert_same_rows(removed_df.select("pkey", "gate"), expected_gates)


def test_quality_gates_apply_in_order_to_duplicate_keys_and_events(spark, tmp_path):
    # Synthetic events, with one payload deliberately corrupted.
    late_load = {"loaded_at": at("03-03")}
    events = [
        make_event("a", "03-01 10:00"),
        make_event("a", "03-01 10:00", pkey="twin of keyless", **late_load),
        make_event("b", "03-01 09:00", pkey="taken"),
        make_event("b", "03-01 10:00", pkey="taken"),
        make_event("b", "03-01 09:00", pkey="twin of winner", **late_load),
        make_event("b", "03-01 10:00", pkey="twin of loser", **late_load),
        *[
            make_event(
                "c",
                "03-01 10:00",
                pkey="broken",
                event_data="{broken",
                user_agent="Spider",
            )
        ]
        * 2,
        make_event(None, None, None, pkey="blank"),
        make_event(None, None, None, pkey="blank again", **late_load),
    ]
    clean_events_to_marts(
        spark, write_datasets(tmp_path, raw_events=events), root=f"{tmp_path}/root"
    )
    tables = Warehouse(spark, f"{tmp_path}/root")
    assert_same_rows(
        tables.mart_events.read().select("pkey"),
        [("twin of keyless",), ("taken",), ("twin of loser",)],
    )
    expected_removed = [
        (None, "key_rejected", "null_key"),
        ("taken", "key_rejected", "conflict"),
        ("twin of winner", "duplicates", None),
        ("broken", "key_rejected", "repeat"),
        ("broken", "quarantined", "invalid_json"),
        ("blank again", "duplicates", None),
        ("blank", "quarantined", "null_timestamp,null_event_name,null_client"),
    ]
    assert_same_rows(
        tables.removed_events.read().select("pkey", "gate", "reason"), expected_removed
    )


def test_unique_events_are_materialized_only_once(spark, tmp_path):
    events = [make_event(f"client {i}", "03-01 10:00", pkey=f"k{i}") for i in range(10)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    clean_events_to_marts(
        spark, write_datasets(tmp_path, raw_events=events), root=f"{tmp_path}/root"
    )
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == len(events)


def test_sample_marts_match_rebuild_from_clean_events(spark, medium_data, tmp_path):
    report_rows = clean_events_to_marts(
        spark, medium_data, root=f"{tmp_path}/root"
    ).collect()
    assert all(row.raw_rows == sum(row[2:7]) for row in report_rows)
    assert sum(row.key_rejected for row in report_rows) == len(
        run_reference_sql("rejected_key_rows", medium_data)[1]
    )

    admitted_dir = write_datasets(
        tmp_path, raw_events=run_reference_sql("stream_enforce_key", medium_data)[1]
    )
    deduplicated_dir = write_datasets(
        tmp_path, raw_events=run_reference_sql("deduplicate_events", admitted_dir)[1]
    )
    quarantined_keys = {
        row[0]
        for row in run_reference_sql("quarantine_bad_events", deduplicated_dir)[1]
    }
    non_bot_rows = run_reference_sql(
        "labelled_events", deduplicated_dir, "SELECT * FROM result WHERE NOT is_bot"
    )[1]
    clean_dir = write_datasets(
        tmp_path,
        raw_events=[row for row in non_bot_rows if row[0] not in quarantined_keys],
    )
    tables = Warehouse(spark, f"{tmp_path}/root")
    assert_same_rows(
        tables.mart_sessions.read(), run_reference_sql("sessions_rebuild", clean_dir)[1]
    )
    assert_same_rows(
        tables.mart_attribution.read(),
        run_reference_sql("attribution_rebuild", clean_dir)[1],
    )
