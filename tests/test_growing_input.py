"""Test incremental processing: jobs rerun under the same root ingest exactly the new input."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries.catalog import QUERIES
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from tests.builders import (
    make_arrow_table,
    at,
    make_edge_case_datasets,
    make_edge_case_extracts,
    write_datasets,
    make_event,
    make_purchase,
)
from tests.comparing import assert_same_rows

QUERY_NAMES = (
    "combine_daily_extracts",
    "load_text_landing",
    "load_raw_events",
    "rejected_key_rows",
    "extracts_to_keyed_events",
    "extracts_to_health_log",
    "stage_events",
    "sessions_daily_refresh",
    "daily_run",
    *(name for name in QUERIES if name.startswith("stream_")),
)


@pytest.fixture(scope="module")
def grown(request, spark, tmp_path_factory):
    """Yield a future per query with its data directory and its results on partial data, full data and a rerun."""
    full_data = make_edge_case_datasets(400)
    full_data["raw_events"] += [
        make_event("burst", "03-08 00:09"),
        make_event("burst", "03-08 00:11"),
    ] * 6
    partial_data = full_data | {
        "raw_events": [
            row
            for row in full_data["raw_events"]
            if row["loaded_at"] < at("03-08 00:10")
        ],
        "landed_events": [
            row for row in full_data["landed_events"] if row["pkey"] < "k2"
        ],
        "extract_records": [
            row
            for row in full_data["extract_records"]
            if row[0].startswith("east") and row[2] < 9
        ],
    }

    def run_incrementally(name, base_dir):
        results = [
            QUERIES[name](
                spark, write_datasets(base_dir, **partial_data), root=f"{base_dir}/root"
            ).collect()
        ]
        data_dir = write_datasets(base_dir, **full_data)
        return (
            data_dir,
            *results,
            *(
                QUERIES[name](spark, data_dir, root=f"{base_dir}/root").collect()
                for _ in range(2)
            ),
        )

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "grown" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("rewritten", [True, False])
def test_events_are_staged_and_counted_regardless_of_loaded_at(
    spark, tmp_path, small_data, rewritten
):
    for name in ("stored_sessions", "stored_attribution", "health_log"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_data}/{name}.parquet")
    (tmp_path / "raw_events.parquet").mkdir()

    def write_and_run(now, file_name, events):
        pq.write_table(
            make_arrow_table(events, RECEIVED_EVENTS_SCHEMA),
            tmp_path / "raw_events.parquet" / file_name,
        )
        return QUERIES["daily_run"](
            spark, str(tmp_path), at(now), f"{tmp_path}/root"
        ).first()

    old_events = [
        make_event("a", "03-01 10:00"),
        make_event("ahead", "03-01 11:00", loaded_at=datetime(2099, 1, 1)),
    ]
    new_events = [
        old_events[0],
        make_event("b", "03-02 10:00", loaded_at=at("01-01")),
        make_purchase("b", "03-02 11:00", "t", 5),
    ]
    write_and_run("03-02 06:00", "one", old_events)
    health = (
        write_and_run("03-03 06:00", "one", old_events + new_events)
        if rewritten
        else write_and_run("03-03 06:00", "two", new_events)
    )
    assert (health.raw_event_count, health.raw_revenue_sum) == (2, 5)
    staged_df = QUERIES["stage_events"](spark, str(tmp_path), f"{tmp_path}/root")
    assert_same_rows(
        staged_df.select("unified_client", "ts"),
        [(row["client_id"], row["ts"]) for row in old_events + new_events],
    )


def test_events_older_than_watermark_raise(spark, tmp_path):
    events = [make_event("a", "03-05")]
    QUERIES["stream_quality_alerts"](
        spark, write_datasets(tmp_path, raw_events=events), f"{tmp_path}/root"
    )
    data_dir = write_datasets(tmp_path, raw_events=[*events, make_event("a", "03-01")])
    with pytest.raises(ValueError, match="arrived before"):
        QUERIES["stream_quality_alerts"](spark, data_dir, f"{tmp_path}/root")


def test_modified_extract_raises(spark, tmp_path):
    header, first, *rest = make_edge_case_extracts()
    load = QUERIES["extracts_to_keyed_events"]
    load(
        spark,
        write_datasets(tmp_path, extract_records=[header, first]),
        f"{tmp_path}/root",
    )
    with pytest.raises(PySparkException, match="have changed"):
        load(
            spark,
            write_datasets(
                tmp_path, extract_records=[header, (*first[:3], "other"), *rest]
            ),
            f"{tmp_path}/root",
        )


@pytest.mark.parametrize(
    "name, table",
    [
        ("sessions_daily_refresh", "sessions"),
        ("sessions_refresh_keep_history", "sessions"),
        ("attribution_daily_upsert", "attribution"),
    ],
)
def test_refresh_write_volume_is_independent_of_unchanged_history_size(
    spark, tmp_path_factory, name, table
):
    def count_rows_written(copies):
        data = make_edge_case_datasets(400)
        base_dir = tmp_path_factory.mktemp(name)
        unchanged_rows = [
            row | {"unified_client": "gone", "transaction_id": "gone"}
            for row in data[f"stored_{table}"]
        ]
        data[f"stored_{table}"] += unchanged_rows * copies
        data_dir = write_datasets(base_dir, **data)
        for day in (8, 9):
            QUERIES[name](spark, data_dir, date(2025, 3, day), f"{base_dir}/root")
        return spark.read.parquet(
            getattr(Warehouse(spark, f"{base_dir}/root"), table).folders()[-1]
        ).count()

    assert 0 < count_rows_written(1) == count_rows_written(10)
