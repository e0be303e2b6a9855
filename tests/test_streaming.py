"""Test that streaming jobs update published results and recover from crashes without data loss or duplicates."""

from datetime import date
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from shoptrail import schemas
from shoptrail.functions.events import CHECKOUT_START
from shoptrail.queries.catalog import QUERIES
from shoptrail.session import get_shuffle_partitions
from shoptrail.streaming import loading
from shoptrail.streaming.arrivals import read_event_stream, read_file_path_stream
from shoptrail.streaming.attribution import LiveAttribution
from shoptrail.streaming.monitors import ClientBursts, DailyHealth, QualityAlerts
from shoptrail.streaming.visits import AbandonedCheckouts, LiveSessions
from tests.builders import make_arrow_table, at, make_event, make_df, make_purchase
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import run_with_crashes


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, tmp_path, inbox):
    """Return a function that runs a job on one micro-batch, crashing after each commit to force a replay."""
    file_ids = count()

    def run_batch(job_factory, *events):
        pq.write_table(
            make_arrow_table(events, schemas.RECEIVED_EVENTS_SCHEMA),
            inbox / f"{next(file_ids)}.parquet",
        )
        assert run_with_crashes(
            lambda: job_factory(read_event_stream(spark, str(inbox))).drain(
                f"{tmp_path}/checkpoint"
            )
        )

    return run_batch


def test_event_one_day_late_merges_two_sessions(spark, tmp_path, deliver):
    sessions = LiveSessions(spark, f"{tmp_path}/live")
    deliver(
        sessions.follow,
        make_event("a", "03-01 10:00"),
        make_event("a", "03-01 11:00"),
        make_event(None, "03-02 10:30"),
    )
    assert sessions.read().count() == 2
    loaded_at = at("03-02 10:30")
    deliver(
        sessions.follow,
        make_event("a", "03-01 10:30", loaded_at=loaded_at),
        make_event("a", "03-01 10:29", loaded_at=loaded_at),
    )
    deliver(sessions.follow, make_event("a", "03-09 00:00"))
    expected = [(at("03-01 10:00"), 3), (at("03-09 00:00"), 1)]
    assert_same_rows(sessions.read().select("session_start", "page_views"), expected)
    assert_same_rows(
        sessions.set_aside.read().select("ts"), [(loaded_at,), (at("03-01 10:29"),)]
    )


def test_purchase_completes_checkout_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    abandoned = AbandonedCheckouts(spark, f"{tmp_path}/live")
    loaded_at = at("03-02 10:00")
    pending_checkouts = [
        make_event(client, "03-01 10:10", CHECKOUT_START)
        for client in ("pays", "too slow")
    ]
    deliver(
        abandoned.follow,
        *pending_checkouts,
        make_purchase("paid", "03-01 10:00", "t1", 1),
    )
    assert abandoned.read().count() == 2
    deliver(
        abandoned.follow,
        make_event("paid", "03-01 10:00", CHECKOUT_START, loaded_at=loaded_at),
        make_event("too slow", "03-01 10:10", CHECKOUT_START, loaded_at=loaded_at),
        make_purchase("pays", "03-01 10:40", "t2", 1, loaded_at=loaded_at),
        make_purchase(
            "too slow", "03-01 10:40:00.000001", "t3", 1, loaded_at=loaded_at
        ),
    )
    assert_same_rows(
        abandoned.read(), [("too slow", at("03-01 10:10"), at("03-01 10:10"))]
    )


def test_late_touchpoints_and_resent_purchases_update_attribution(
    spark, tmp_path, deliver
):
    attribution = LiveAttribution(spark, f"{tmp_path}/live")
    deliver(attribution.follow, make_purchase("a", "03-08 10:00", "t", 10))
    deliver(
        attribution.follow,
        make_event("a", "03-01 10:00", channel="ads", loaded_at=at("06-01")),
    )
    assert_same_rows(attribution.read(), [("t", 10, "ads", "direct", date(2025, 3, 8))])
    deliver(
        attribution.follow,
        make_purchase("a", "03-09 10:00", "t", 5, "mail", loaded_at=at("06-02")),
    )
    assert_same_rows(attribution.read(), [("t", 5, "direct", "mail", date(2025, 3, 8))])


def test_enforce_key_rejects_duplicate_keys_across_batches(tables, deliver):
    events = tables.admitted
    quarantine = tables.rejected
    job_factory = partial(loading.enforce_key, events=events, quarantine=quarantine)
    deliver(
        job_factory,
        make_event("first", "03-01", pkey="k"),
        make_event("keyless", "03-01"),
    )
    deliver(
        job_factory,
        make_event("copy", "01-01", pkey="k", loaded_at=at("12-01")),
        make_event("new", "12-01", pkey="n"),
    )
    assert_same_rows(events.read().select("client_id"), [("first",), ("new",)])
    assert_same_rows(
        quarantine.read().select("client_id", "reason"),
        [("keyless", "null_key"), ("copy", "known_key")],
    )


def test_staging_preserves_source_duplicates_and_adds_none_on_replay(tables, deliver):
    for _ in range(2):
        deliver(
            partial(loading.stage, staging=tables.staging),
            make_event(None, None),
            make_event("a", "03-01"),
        )
    assert_same_rows(
        tables.staging.read().select("event_date"), [(None,), (date(2025, 3, 1),)] * 2
    )


def test_daily_health_includes_arbitrarily_late_events(spark, tmp_path, deliver):
    health = DailyHealth(spark, f"{tmp_path}/live")
    deliver(health.follow, make_event("a", "03-01 10:00", user_agent="bot"))
    deliver(
        health.follow,
        make_purchase("a", "03-01 09:00", "t", 5, loaded_at=at("12-01")),
        make_event("a", None),
    )
    assert_same_rows(
        health.read(), [(date(2025, 3, 1), 2, at("03-01 10:00"), 5, 1, 50.0)]
    )


def test_running_query_picks_up_new_files_without_leaking_config(
    spark, tmp_path, inbox
):
    health = DailyHealth(spark, f"{tmp_path}/live")
    original_partitions = get_shuffle_partitions(spark)
    query = health.follow(read_event_stream(spark, str(inbox))).start(
        f"{tmp_path}/checkpoint", processingTime="0 seconds"
    )
    try:
        assert get_shuffle_partitions(spark) == original_partitions
        for event_count in (1, 2):
            make_df(spark, [make_event("a", "03-01")]).write.parquet(
                f"{inbox}/{event_count}"
            )
            query.processAllAvailable()
            assert health.read().first().raw_event_count == event_count
    finally:
        query.stop()


def test_alert_is_retracted_when_hourly_metric_recovers(spark, tmp_path, deliver):
    alerts = QualityAlerts(spark, f"{tmp_path}/live")
    deliver(alerts.follow, make_event("a", "03-01 10:00"))
    assert_same_rows(alerts.read(), [(at("03-01 10:00"), "null_referrer", 1, 1, 1.0)])
    deliver(alerts.follow, make_event("a", "03-01 10:59", referrer=""))
    assert_same_rows(alerts.read(), [])


def test_clock_skew_does_not_drop_late_burst_events(spark, tmp_path, deliver):
    bursts = ClientBursts(spark, f"{tmp_path}/live")
    loaded_at = at("03-02 10:04:59.999999")
    future_event = make_event("b", "03-03 10:04:59.999999", loaded_at=loaded_at)
    deliver(bursts.follow, *[make_event("a", "03-01 09:59")] * 10, future_event)
    deliver(
        bursts.follow, make_event("a", "03-01 10:04:59.999999", loaded_at=loaded_at)
    )
    assert_same_rows(bursts.read(), [("a", at("03-01 09:55"), 11, False)])


def test_each_csv_file_is_ingested_once_using_its_own_header(
    spark, tmp_path, tables, inbox
):
    events = tables.filed_events
    quarantine = tables.long_records
    job = loading.ingest_extracts(
        read_file_path_stream(spark, str(inbox)), events, quarantine
    )
    for name, text in {
        "b 1.csv": "client_id,referrer\nold,r\n1,2,3\n",
        "a.csv": "referrer,clientId\ns,new\n",
    }.items():
        (inbox / name).write_text(text)
        assert run_with_crashes(lambda: job.drain(f"{tmp_path}/checkpoint")) == 2
    loaded_df = events.read().select("client_id", "clientid", "referrer")
    assert_same_rows(loaded_df, [("old", None, "r"), (None, "new", "s")])
    assert quarantine.read().count() == 1


def test_interrupted_replay_resumes_under_same_root(spark, small_data, tmp_path):
    replay = partial(
        QUERIES["stream_daily_health"], spark, small_data, root=str(tmp_path)
    )
    assert run_with_crashes(replay) == 7
    assert_same_rows(replay(), run_reference_sql("stream_daily_health", small_data)[1])
