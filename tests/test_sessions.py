"""Test sessionization and incremental refresh against examples and a day-by-day Python reference implementation."""

import random
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from shoptrail.functions.events import (
    ADD_TO_CART,
    CHECKOUT_START,
    CLIENT_COLUMN,
    EMAIL_SIGNUP,
)
from shoptrail.functions.times import DAY, day_range
from shoptrail.operators import session_refresh, sessions
from shoptrail.operators.sessions import SESSION_GAP
from shoptrail.operators.staging import stage_events
from shoptrail.plans.refreshing import replace_client_sessions
from shoptrail.schemas import STORED_SESSIONS_SCHEMA
from shoptrail.sources.scratch import materialize
from tests.builders import make_edge_case_events, make_event, make_df, make_purchase
from tests.comparing import assert_same_rows

MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)
SESSION_SUMMARY_COLUMNS = (
    CLIENT_COLUMN,
    "session_id",
    "session_start",
    "session_end",
    "last_updated_date",
)


@pytest.fixture(scope="module")
def staged(spark):
    events = [
        make_event("a", "03-01 10:00", channel="zeta", user_agent="iPhone"),
        make_event("a", "03-01 10:30", ADD_TO_CART, "alpha"),
        make_event("a", "03-01 11:00:00.000001", CHECKOUT_START),
        make_purchase("a", "03-01 11:05", "t1", 100),
        make_event("a", "03-02 09:00"),
        make_event("a", None),
        make_event("b", "03-01 23:50", channel="meta"),
        make_purchase("b", "03-02 00:10", "t2", 40),
        make_event("c", "03-01 08:00", EMAIL_SIGNUP),
        *[make_purchase(None, "03-02 12:00", "t3", None)] * 2,
    ]
    return stage_events(make_df(spark, events))


def test_sessions_split_only_when_inactivity_exceeds_gap(staged):
    sessions_df = sessions.build_sessions(staged).drop("session_start", "session_end")
    expected = [
        ("a", 1, 1, 1, 0, 0, 0, "alpha", "zeta", "desktop"),
        ("a", 2, 0, 0, 1, 1, 100, "direct", "direct", "desktop"),
        ("a", 3, 1, 0, 0, 0, 0, "direct", "direct", "desktop"),
        ("b", 1, 1, 0, 0, 1, 40, "direct", "meta", "desktop"),
        ("c", 1, 0, 0, 0, 0, 0, "direct", "direct", "desktop"),
        (None, 1, 0, 0, 0, 2, None, "direct", "direct", "desktop"),
    ]
    assert_same_rows(sessions_df, expected)


def test_sessions_by_time_select_channels_and_device_by_event_time(staged):
    first_session = (
        sessions.build_sessions_by_time(staged)
        .filter(f"{CLIENT_COLUMN} = 'a' AND session_id = 1")
        .first()
    )
    assert (
        first_session.first_channel,
        first_session.last_channel,
        first_session.device,
    ) == ("zeta", "alpha", "mobile")


def test_continuous_activity_merges_few_partial_sessions_into_one(spark):
    events = spark.range(2 * 86400).select(
        lit("busy").alias(CLIENT_COLUMN), timestamp_seconds("id").alias("ts")
    )
    assert sessions.build_partial_sessions(events, {}).count() == 96
    assert sessions.sessionize(events, {}).count() == 1


def test_smallest_key_breaks_session_start_ties_across_partitions(spark):
    events = [
        make_event(None, "03-01 10:00", pkey=key)
        for key in [None, "a", "a", *"bcdefghijk"]
    ]
    tagged_rows = sessions.tag_events_with_sessions(
        stage_events(make_df(spark, events).repartition(5))
    ).collect()
    assert [(row.pkey, row.prev_ts) for row in tagged_rows if row.new_session_flag] == [
        ("a", None)
    ]
    assert [row.session_id for row in tagged_rows] == [1] * len(events)


def test_replacing_client_sessions_drops_earlier_days(spark, staged):
    stored_df = empty_df = make_df(spark, [], STORED_SESSIONS_SCHEMA)
    for day in (MARCH_1, MARCH_2):
        stored_df = materialize(
            session_refresh.build_session_replacements(stored_df, staged, [day]).rows,
            "sessions",
        )
    expected = [("a", 1, 0), ("b", 1, 40), ("c", 1, 0), (None, 1, None)]
    assert_same_rows(
        stored_df.select(CLIENT_COLUMN, "session_id", "session_revenue"), expected
    )
    assert_same_rows(
        session_refresh.build_session_replacements(
            empty_df, staged, [MARCH_1, MARCH_2]
        ).rows,
        stored_df,
    )


def test_day_covered_by_multi_day_run_is_not_reapplied(staged, tables):
    replace_client_sessions(tables.sessions, staged, [MARCH_1, MARCH_2])
    before_df = tables.sessions.read()
    replace_client_sessions(tables.sessions, staged, [MARCH_2])
    assert_same_rows(tables.sessions.read(), before_df)


def test_daily_refresh_with_history_is_idempotent_and_matches_rebuild(spark, staged):
    stored_df = make_df(spark, [], STORED_SESSIONS_SCHEMA)
    for day in (MARCH_1, MARCH_2, MARCH_2):
        stored_df = materialize(
            session_refresh.keep_history(stored_df, staged, day, day).rows, "sessions"
        )
    assert_same_rows(
        stored_df.drop("last_updated_date"), sessions.build_sessions(staged)
    )


def reference_session_refresh(session_rows, events, day):
    day_start = datetime.combine(day, time())
    for client in {client for client, ts in events if ts.date() == day}:
        reopened_rows = [
            row
            for row in session_rows
            if row[0] == client and row[3] >= day_start - SESSION_GAP
        ]
        session_rows = [row for row in session_rows if row not in reopened_rows]
        rebuild_start = min([day_start, *(row[2] for row in reopened_rows)])
        session_id = max(
            (row[1] for row in session_rows if row[0] == client), default=0
        )
        prev_ts = None
        for ts in sorted(
            ts
            for event_client, ts in events
            if event_client == client and rebuild_start <= ts < day_start + DAY
        ):
            if prev_ts is None or ts - prev_ts > SESSION_GAP:
                session_id += 1
                session_rows.append([client, session_id, ts, ts, day + DAY])
            session_rows[-1][3] = prev_ts = ts
    return session_rows


@pytest.mark.parametrize("seed", range(3))
def test_single_pass_backfill_matches_daily_refreshes(spark, seed):
    staged_df = stage_events(make_df(spark, make_edge_case_events(900, seed)))
    events = [
        tuple(row)
        for row in staged_df.select(CLIENT_COLUMN, "ts").dropna(subset="ts").collect()
    ]
    choice = random.Random(seed).choice
    session_rows = [
        [
            client,
            choice(range(1, 9)),
            ts - timedelta(hours=choice([0, 1, 60])),
            ts,
            date(2025, 1, 1),
        ]
        for client, ts in (choice(events) for _ in range(150))
    ]
    stored_df = make_df(
        spark,
        [dict(zip(SESSION_SUMMARY_COLUMNS, row)) for row in session_rows],
        STORED_SESSIONS_SCHEMA,
    )
    days = day_range(date(2025, 2, 26), date(2025, 3, 6))
    for day in days:
        session_rows = reference_session_refresh(session_rows, events, day)
    assert_same_rows(
        session_refresh.keep_history(
            stored_df, staged_df, days[0], days[-1]
        ).rows.select(*SESSION_SUMMARY_COLUMNS),
        session_rows,
    )


def test_late_event_merges_and_renumbers_sessions(spark):
    on_time_events = [
        make_event(None, ts) for ts in ("03-01 10:00", "03-01 11:00", "03-01 15:00")
    ] + [make_event("b", "03-01 10:00")]
    stored_df = sessions.build_sessions(stage_events(make_df(spark, on_time_events)))
    staged_df = stage_events(
        make_df(spark, [*on_time_events, make_event(None, "03-01 10:30")])
    )
    changes_df = materialize(
        session_refresh.compute_session_changes(
            stored_df, staged_df, staged_df.select(CLIENT_COLUMN).distinct()
        ),
        "changes",
    )
    assert_same_rows(
        changes_df.select("session_id", "change"),
        [(1, "update"), (2, "update"), (3, "delete")],
    )
    assert_same_rows(
        session_refresh.apply_changes(stored_df, changes_df),
        sessions.build_sessions(staged_df),
    )
