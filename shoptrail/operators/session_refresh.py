"""Incremental refresh strategies for the session table. Each computes the rows to delete and insert.

A multi-day refresh is equivalent to applying the daily refreshes in order, but is computed in one pass.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    greatest,
    isnull,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.functions.times import DAY, between_days, start_of_day, on_days
from shoptrail.operators.keys import join_lookup
from shoptrail.operators.sessions import SESSION_GAP, build_sessions
from shoptrail.schemas import SESSIONS_SCHEMA, STORED_SESSIONS_SCHEMA
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import ChangeSet

SESSION_KEY = (CLIENT_COLUMN, "session_id")


def get_active_clients(staged_events: DataFrame) -> DataFrame:
    """Return the distinct non-null client IDs in the events."""
    return staged_events.select(CLIENT_COLUMN).dropna().distinct()


def find_stale_sessions(
    stored_sessions: DataFrame, staged_events: DataFrame, day: date
) -> DataFrame:
    """Return the stored sessions that `build_session_replacements` would remove for `day`."""
    return join_lookup(
        stored_sessions,
        get_active_clients(staged_events.filter(on_days([day]))),
        [CLIENT_COLUMN],
        "left_semi",
    )


def build_session_replacements(
    stored_sessions: DataFrame,
    staged_events: DataFrame,
    days: Sequence[date],
    gap: timedelta = SESSION_GAP,
) -> ChangeSet:
    """Build a change set that replaces all stored sessions of each day's active clients with that day's sessions.

    Each client retains only the sessions from its latest active day, numbered from 1 and split at midnight.
    Anonymous sessions are never removed, so rerunning a day duplicates them. `keep_history` has none of
    these limitations.
    """
    events = staged_events.filter(on_days(days))
    new_sessions = build_sessions(events, gap, keys=(CLIENT_COLUMN, "event_date"))
    if len(days) > 1:
        new_sessions = new_sessions.withColumn(
            "latest_day", F.max("event_date").over(Window.partitionBy(CLIENT_COLUMN))
        )
        new_sessions = new_sessions.filter(
            isnull(CLIENT_COLUMN) | (col("event_date") == col("latest_day"))
        )
    new_sessions = new_sessions.withColumn(
        "last_updated_date", date_add("event_date", 1)
    )
    unchanged_sessions, removed_sessions = (
        join_lookup(stored_sessions, get_active_clients(events), [CLIENT_COLUMN], how)
        for how in ("left_anti", "left_semi")
    )
    return ChangeSet(
        unchanged_sessions,
        removed_sessions,
        new_sessions.select(*STORED_SESSIONS_SCHEMA.names),
    )


def _is_reopened(gap: timedelta) -> Column:
    """Check whether a stored session could extend into its client's `first_active` date; false if that is null."""
    return coalesce(
        col("session_end") >= col("first_active").cast("timestamp") - gap, lit(False)
    )


def _summarize_stored_sessions(
    stored_sessions: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Find the earliest reopened session start and last retained session ID per active client with stored sessions."""
    active_clients = events.groupBy(CLIENT_COLUMN).agg(
        F.min("event_date").alias("first_active")
    )
    return (
        join_lookup(stored_sessions, active_clients, [CLIENT_COLUMN])
        .groupBy(CLIENT_COLUMN, "first_active")
        .agg(
            F.min(when(_is_reopened(gap), col("session_start"))).alias("restart"),
            F.max(when(~_is_reopened(gap), col("session_id"))).alias("last_kept_id"),
        )
    )


def keep_history(
    stored_sessions: DataFrame,
    staged_events: DataFrame,
    first_day: date,
    last_day: date,
    gap: timedelta = SESSION_GAP,
) -> ChangeSet:
    """Refresh sessions from `first_day` to `last_day`, preserving older sessions and continuing their ID sequence.

    For each day a client is active, its sessions that end within `gap` before that day, or later, are
    reopened and rebuilt from their events. Only the first active day can reopen stored rows, since later
    days only affect rebuilt sessions. Null client IDs are treated as one client, so the refresh is idempotent.
    """
    if gap > DAY:
        raise ValueError(f"a daily refresh needs a gap of at most one day, not {gap}")
    events = staged_events.filter(between_days(first_day, last_day))
    client_history = materialize(
        _summarize_stored_sessions(stored_sessions, events, gap), "session-history"
    )
    stored_with_history = join_lookup(
        stored_sessions, client_history, [CLIENT_COLUMN], "left"
    )

    lookback_clients = client_history.filter(
        col("restart") < start_of_day(first_day)
    ).select(CLIENT_COLUMN, "restart")
    earliest_day = lookback_clients.agg(F.min(to_date("restart"))).first()[0]
    if earliest_day:
        lookback_events = join_lookup(
            staged_events.filter(between_days(earliest_day, first_day - DAY)),
            lookback_clients,
            [CLIENT_COLUMN],
        )
        events = events.unionByName(
            lookback_events.filter(col("ts") >= col("restart")).drop("restart")
        )

    # A session is last rebuilt on its end date, or on the next day if it is still open and the client is active again.
    timeout_date = to_date(col("session_end") + gap)
    next_session_date = to_date(
        lead("session_start").over(
            Window.partitionBy(CLIENT_COLUMN).orderBy("session_id")
        )
    )
    last_build_date = when(next_session_date == timeout_date, timeout_date).otherwise(
        to_date("session_end")
    )
    rebuilt_sessions = build_sessions(events, gap).withColumn(
        "built_on", last_build_date
    )
    new_sessions = join_lookup(
        rebuilt_sessions, client_history, [CLIENT_COLUMN], "left"
    ).withColumns(
        {
            "session_id": col("session_id") + coalesce("last_kept_id", lit(0)),
            "last_updated_date": date_add(greatest("built_on", "first_active"), 1),
        }
    )
    change_set_dfs = (
        stored_with_history.filter(~_is_reopened(gap)),
        stored_with_history.filter(_is_reopened(gap)),
        new_sessions,
    )
    return ChangeSet(
        *(df.select(*STORED_SESSIONS_SCHEMA.names) for df in change_set_dfs)
    )


def compute_session_changes(
    stored_sessions: DataFrame,
    staged_events: DataFrame,
    clients: DataFrame,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Diff the stored sessions of `clients` against sessions rebuilt from their events. `clients` must be distinct.

    `change` is insert, update or delete. Deletes carry the stored values; inserts and updates carry the new ones.
    """
    values = struct(
        *(name for name in SESSIONS_SCHEMA.names if name not in SESSION_KEY)
    )
    existing_sessions = join_lookup(
        stored_sessions, clients, [CLIENT_COLUMN], "left_semi"
    )
    rebuilt_sessions = build_sessions(
        join_lookup(staged_events, clients, [CLIENT_COLUMN]), gap
    )
    join_key = struct(*SESSION_KEY).alias("key")
    old_values = col("old")
    new_values = col("new")
    change_type = (
        when(old_values.isNull(), "insert")
        .when(new_values.isNull(), "delete")
        .otherwise("update")
    )
    return (
        existing_sessions.select(join_key, values.alias("old"))
        .join(rebuilt_sessions.select(join_key, values.alias("new")), "key", "full")
        .filter(~old_values.eqNullSafe(new_values))
        .select(
            "key",
            coalesce(new_values, old_values).alias("values"),
            change_type.alias("change"),
        )
        .select("key.*", "values.*", "change")
    )


def apply_changes(stored_sessions: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the result of `compute_session_changes` into the stored sessions."""
    unchanged_sessions = join_lookup(
        stored_sessions, changes.select(*SESSION_KEY), SESSION_KEY, "left_anti"
    )
    return unchanged_sessions.unionByName(
        changes.filter(col("change") != "delete").select(*stored_sessions.columns)
    )
