"""Test that streaming tables stay compact, write incrementally and remain correct over many micro-batches."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.plans.warehouse import Warehouse
from shoptrail.streaming.attribution import LiveAttribution
from shoptrail.streaming.loading import KeyIndex, enforce_key
from shoptrail.streaming.visits import LiveSessions
from tests.builders import make_edge_case_events, write_datasets, make_event, make_df
from tests.comparing import assert_same_rows, run_reference_sql

BATCHES, MAX_FOLDERS = 30, 6


@pytest.fixture(scope="module")
def after_many_batches(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("stream")
    events = make_edge_case_events(600)
    load_times = sorted({row["loaded_at"] for row in events})
    batch_by_load_time = {
        loaded_at: index * BATCHES // len(load_times)
        for index, loaded_at in enumerate(load_times)
    }
    tables = Warehouse(spark, str(base_dir))
    sessions = LiveSessions(spark, f"{base_dir}/visits")
    attribution = LiveAttribution(spark, f"{base_dir}/credits")
    stored_tables = [
        tables.admitted,
        tables.rejected,
        sessions._sessions,
        attribution._runs,
        attribution._transactions,
    ]
    for table in stored_tables:
        table.max_commits = MAX_FOLDERS

    def run_batches(job):
        for batch_id in range(BATCHES):
            job.step(
                make_df(
                    spark,
                    [
                        row
                        for row in events
                        if batch_by_load_time[row["loaded_at"]] == batch_id
                    ],
                ),
                f"batch-{batch_id}",
            )

    empty_df = make_df(spark, [])
    jobs = (
        sessions.follow(empty_df),
        attribution.follow(empty_df),
        enforce_key(empty_df, tables.admitted, tables.rejected),
    )
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(run_batches, jobs))
    outputs = {
        "stream_sessions": sessions,
        "stream_attribution_upsert": attribution,
        "stream_enforce_key": stored_tables[0],
    }
    return (
        write_datasets(base_dir, raw_events=events),
        outputs,
        [*stored_tables, KeyIndex(tables.admitted)],
    )


def test_streaming_results_match_batch_reference(after_many_batches):
    data_dir, outputs, _ = after_many_batches
    for name, table in outputs.items():
        assert_same_rows(table.read(), run_reference_sql(name, data_dir)[1])


def test_compaction_bounds_folder_count_and_merges_runs(spark, after_many_batches):
    _, outputs, stored_tables = after_many_batches
    assert all(1 <= len(table.folders()) <= MAX_FOLDERS for table in stored_tables)
    compacted_df = spark.read.parquet(
        outputs["stream_attribution_upsert"]._runs.folders()[0]
    )
    assert (
        compacted_df.count()
        == compacted_df.select("unified_client", "channel", "period").distinct().count()
        > 50
    )


def test_batch_rewrites_only_affected_sessions(spark, tmp_path):
    live_sessions = LiveSessions(spark, str(tmp_path))
    process_batch = live_sessions.follow(make_df(spark, [])).step
    process_batch(
        make_df(spark, [make_event(f"client {i}", "03-01 10:00") for i in range(100)]),
        "first",
    )
    process_batch(make_df(spark, [make_event("client 7", "03-01 10:05")]), "second")
    assert spark.read.parquet(live_sessions._sessions.folders()[-1]).count() == 2
    assert live_sessions.read().count() == 100
