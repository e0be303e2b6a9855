"""Jobs that refresh a single table. Each makes one atomic commit, so a failure leaves no partial update.

A run processes the day before its run date. For jobs that take a `label`, a rerun with the same label is
skipped. Without a label the job runs again, which picks up late-arriving events and is otherwise idempotent.
"""

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from shoptrail.operators import monitoring, session_refresh
from shoptrail.operators.attribution import build_attribution, upsert_attribution
from shoptrail.operators.staging import label_events
from shoptrail.plans.intake import load_new_rows
from shoptrail.schemas import STAGED_EVENTS_SCHEMA, STORED_STAGING_SCHEMA
from shoptrail.sources.feeds import Feed
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import ChangelogTable, Table, step_of

STAGING_VIEW = "staged_events"

_DAY_RANGE_LABEL_PATTERN = re.compile(r"days-([\d-]+)-to-([\d-]+)")


def refresh_staging(
    table: Table, events: Feed, view_name: str = STAGING_VIEW
) -> DataFrame:
    """Append events missing from the staging table, regardless of arrival time, and register it as a temp view."""
    load_new_rows(
        events,
        [table],
        table.append_batch,
        lambda df: label_events(df).select(*STORED_STAGING_SCHEMA.names),
    )
    staged_events = table.read().select(*STAGED_EVENTS_SCHEMA.names)
    staged_events.createOrReplaceTempView(view_name)
    return staged_events


def format_day_range_label(days: Sequence[date]) -> str:
    return f"days-{min(days)}-to-{max(days)}"


def replace_client_sessions(
    table: ChangelogTable,
    staged_events: DataFrame,
    days: Sequence[date],
    input_version: str = "",
) -> None:
    """Replace the sessions of the clients active on `days`.

    The most recent date range is reprocessed if `input_version` has changed. Otherwise, days in a previously
    applied range are skipped, since reprocessing them would duplicate anonymous sessions.
    """
    committed_steps = list(map(step_of, table.labels()))
    if days and [step_of(commit.label) for commit in table.live_commits()[-1:]] != [
        format_day_range_label(days)
    ]:
        applied_ranges = [
            match.groups()
            for match in map(_DAY_RANGE_LABEL_PATTERN.fullmatch, committed_steps)
            if match
        ]
        days = [
            day
            for day in days
            if not any(start <= day.isoformat() <= end for start, end in applied_ranges)
        ]
    if days:
        label = f"{format_day_range_label(days)}.{input_version}"
        table.revise(
            lambda stored_sessions: session_refresh.build_session_replacements(
                stored_sessions, staged_events, days
            ),
            label,
        )


def extend_sessions(
    table: ChangelogTable,
    staged_events: DataFrame,
    first_day: date,
    last_day: date,
    label: str = "",
) -> None:
    """Refresh sessions for a date range, preserving history and merging sessions that span midnight."""
    table.revise(
        lambda stored_sessions: session_refresh.keep_history(
            stored_sessions, staged_events, first_day, last_day
        ),
        label,
    )


def repair_sessions(
    table: Table, staged_events: DataFrame, clients: DataFrame
) -> DataFrame:
    """Rebuild the sessions of `clients`, merge the changes into the table, and return the changes."""
    stored_sessions = table.read()
    clients = materialize(clients, "clients-to-repair")
    changes = materialize(
        session_refresh.compute_session_changes(
            stored_sessions, staged_events, clients
        ),
        "session-changes",
    )
    table.replace(session_refresh.apply_changes(stored_sessions, changes))
    return changes


def refresh_attribution(
    table: ChangelogTable,
    staged_events: DataFrame,
    days: Sequence[date],
    label: str = "",
) -> None:
    """Attribute the purchases made on `days` and upsert them by transaction."""
    if not table.has(label):
        updates = materialize(build_attribution(staged_events, days), "attributed")
        table.revise(
            lambda stored_attribution: upsert_attribution(
                stored_attribution, updates, days
            ),
            label,
        )


def log_health(
    table: Table,
    staged_events: DataFrame,
    attribution: DataFrame,
    days: Sequence[date],
    now: datetime | None = None,
    label: str = "",
) -> None:
    """Compute health metrics for `days` and upsert them into the health log."""
    health_metrics = monitoring.build_health_rows(staged_events, attribution, days, now)
    table.replace(monitoring.upsert_health(table.read(), health_metrics, days), label)
