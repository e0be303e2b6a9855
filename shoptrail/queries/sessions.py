"""Session queries: sessionization and incremental refreshes of the session table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import CLIENT_COLUMN, is_late
from shoptrail.functions.times import DAY
from shoptrail.operators import sessions
from shoptrail.operators.session_refresh import find_stale_sessions
from shoptrail.operators.staging import label_events
from shoptrail.plans import refreshing
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries import FIRST_DAY, LAST_DAY, RUN_DATE
from shoptrail.queries.inputs import (
    load_staged_events,
    get_seeded_warehouse,
    traced_events,
)
from shoptrail.sources.datasets import raw_events, read_feed


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every event with its session number, so that events can be joined to sessions."""
    return sessions.tag_events_with_sessions(load_staged_events(spark, data_dir))


def sessions_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the session table from the full event history."""
    table = Warehouse(spark, root).rebuilt_sessions
    table.replace(sessions.build_sessions(load_staged_events(spark, data_dir, root)))
    return table.read()


def sessions_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions for identified clients, with the channels and device of their first and last event."""
    return sessions.build_sessions_by_time(traced_events(spark, data_dir))


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts, lengths and conversions across inactivity timeouts from five minutes to one day."""
    return sessions.compute_gap_sensitivity(traced_events(spark, data_dir))


def sessions_stale_preview(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Preview the sessions the daily refresh would delete from the table under `root`, falling back to the seed data."""
    stored_sessions = get_seeded_warehouse(spark, data_dir, root).sessions.read()
    return find_stale_sessions(
        stored_sessions, load_staged_events(spark, data_dir), run_date - DAY
    )


def sessions_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Replace all stored sessions of clients active on the previous day with that day's sessions."""
    table = get_seeded_warehouse(spark, data_dir, root).sessions
    input_version = read_feed(spark, data_dir, "raw_events").version
    refreshing.replace_client_sessions(
        table,
        load_staged_events(spark, data_dir, root),
        [run_date - DAY],
        input_version,
    )
    return table.read()


def sessions_refresh_keep_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Add the previous day's sessions, preserving history and numbering, and merging sessions that span midnight."""
    return sessions_catch_up(spark, data_dir, run_date - DAY, run_date - DAY, root)


def sessions_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    root: str | None = None,
) -> DataFrame:
    """Backfill sessions for a date range in a single pass, preserving history."""
    table = get_seeded_warehouse(spark, data_dir, root).sessions
    refreshing.extend_sessions(
        table, load_staged_events(spark, data_dir, root), first_day, last_day
    )
    return table.read()


def sessions_late_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a session table without late-arriving events, repair it with them, and return the changes."""
    events = label_events(raw_events(spark, data_dir))
    table = Warehouse(spark, root).rebuilt_sessions
    table.replace(sessions.build_sessions(events.filter(~is_late())))
    return refreshing.repair_sessions(
        table, events, events.filter(is_late()).select(CLIENT_COLUMN).distinct()
    )
