"""Sessionization and abandoned checkout detection for out-of-order events.

Spark's session windows and stream-stream joins emit a row only after the watermark passes it, here two
days later, and keep all of a client's state in one task. These jobs instead use the batch operators to
merge each micro-batch into the stored rows it can affect, and write only the changes. This keeps results
current, spreads a hot client key across tasks, and allows batches to arrive in any order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, to_date, when

from shoptrail.functions.events import CHECKOUT_START, CLIENT_COLUMN, PURCHASE, is_event
from shoptrail.functions.times import MINUTE, to_micros, time_bucket
from shoptrail.operators.keys import join_lookup
from shoptrail.operators.sessions import (
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
    session_table_measures,
)
from shoptrail.operators.staging import label_events
from shoptrail.schemas import (
    DATE,
    RECEIVED_EVENTS_SCHEMA,
    SESSIONS_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
    drop_fields,
)
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import ChangelogTable, Table
from shoptrail.streaming.arrivals import StreamingJob, is_within_clock_skew


def _read_nearby_rows(
    table: Table, batch_df: DataFrame, start_col: str, end_col: str, margin: timedelta
) -> DataFrame:
    """Return the stored rows within `margin` of their client's time range in the batch.

    The table is partitioned by the `day` on which each row ends, so earlier partitions are pruned.
    """
    client_bounds_df = batch_df.groupBy(CLIENT_COLUMN).agg(
        (F.min(start_col) - margin).alias("since"),
        (F.max(end_col) + margin).alias("until"),
    )
    first_day = batch_df.agg(to_date(F.min(start_col) - margin)).first()[0]
    recent_df = join_lookup(
        table.read().filter(col("day") >= first_day), client_bounds_df, [CLIENT_COLUMN]
    )
    return recent_df.filter(
        (col(end_col) >= col("since")) & (col(start_col) <= col("until"))
    ).drop("since", "until")


class LiveSessions:
    """Incrementally updated sessions, including open ones. A late event can extend a session or merge two.

    Events with no client, no event time or too much clock skew are quarantined in `set_aside`.
    """

    INPUT = tuple(RECEIVED_EVENTS_SCHEMA.names)
    HAS_WATERMARK = False

    _SESSIONS = columns(*drop_fields(SESSIONS_SCHEMA, "session_id"), day=DATE)

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        self._sessions = ChangelogTable(
            spark, f"{path}/sessions", self._SESSIONS, ["day"]
        )
        self.set_aside = Table(spark, f"{path}/set_aside", RECEIVED_EVENTS_SCHEMA)
        self._gap = gap

    def follow(self, event_stream: DataFrame) -> StreamingJob:
        return StreamingJob(event_stream, self._absorb)

    def read(self) -> DataFrame:
        return self._sessions.read().drop("day")

    def _absorb(self, batch_df: DataFrame, label: str) -> None:
        events = label_events(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.set_aside.append_batch(
                events.filter(~is_within_clock_skew()), label
            ),
            lambda: self._extend_sessions(events, label),
        )

    def _extend_sessions(self, events: DataFrame, label: str) -> None:
        if self._sessions.has(label):
            return
        measures = session_table_measures()
        partial_sessions_df = materialize(
            build_partial_sessions(
                events.filter(is_within_clock_skew()), measures, self._gap
            ).drop("slice"),
            "pieces",
        )
        affected_df = _read_nearby_rows(
            self._sessions,
            partial_sessions_df,
            "session_start",
            "session_end",
            self._gap,
        )
        merged_df = merge_partial_sessions(
            partial_sessions_df.unionByName(affected_df.drop("day")),
            measures,
            self._gap,
        )
        self._sessions.change(
            affected_df, merged_df.withColumn("day", to_date("session_end")), label
        )


class AbandonedCheckouts:
    """Checkouts not followed by a purchase from the same client within `timeout`, regardless of arrival order.

    Pending checkouts are included, and are retracted if a matching purchase arrives.
    """

    INPUT = ("client_id", "clientid", "ts", "event_name", "loaded_at")
    HAS_WATERMARK = False

    _SIGNALS = columns(
        unified_client=STRING, ts=TIMESTAMP, event_name=STRING, loaded_at=TIMESTAMP
    )

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = 30 * MINUTE
    ):
        # Stores unpaid checkouts, and also purchases because a matching checkout may arrive late.
        self._signals = ChangelogTable(
            spark, path, columns(*self._SIGNALS, day=DATE), ["day"]
        )
        self._patience = timeout

    def follow(self, event_stream: DataFrame) -> StreamingJob:
        events_df = label_events(event_stream).filter(
            is_within_clock_skew() & col("event_name").isin(CHECKOUT_START, PURCHASE)
        )
        return StreamingJob(events_df.select(*self._SIGNALS.names), self._absorb)

    def read(self) -> DataFrame:
        checkouts_df = self._signals.read().filter(is_event(CHECKOUT_START))
        return checkouts_df.select(
            CLIENT_COLUMN,
            col("ts").alias("started_at"),
            col("loaded_at").alias("first_loaded"),
        )

    def _absorb(self, batch_df: DataFrame, label: str) -> None:
        if self._signals.has(label):
            return
        affected_df = _read_nearby_rows(
            self._signals, batch_df, "ts", "ts", self._patience
        )
        deduplicated_df = (
            batch_df.unionByName(affected_df.drop("day"))
            .groupBy(CLIENT_COLUMN, "ts", "event_name")
            .agg(F.min("loaded_at").alias("loaded_at"))
        )
        checkouts_df = deduplicated_df.filter(is_event(CHECKOUT_START))
        purchases_df = deduplicated_df.filter(is_event(PURCHASE))
        retained_df = self._unpaid(checkouts_df, purchases_df).unionByName(purchases_df)
        self._signals.change(
            affected_df, retained_df.withColumn("day", to_date("ts")), label
        )

    def _unpaid(self, checkouts_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        """Return the checkouts with no purchase within the timeout.

        Time buckets are one timeout long, so only the last purchase in a checkout's bucket and the first in the next matter.
        """
        ts = col("ts")
        bucket = time_bucket("ts", self._patience)
        is_same_bucket = col("slice") == bucket
        purchase_bounds_df = (
            purchases_df.withColumn(
                "slice", explode(array(bucket, bucket - to_micros(self._patience)))
            )
            .groupBy(CLIENT_COLUMN, "slice")
            .agg(
                F.max(when(is_same_bucket, ts)).alias("last"),
                F.min(when(~is_same_bucket, ts)).alias("next"),
            )
        )
        is_paid = (col("last") >= ts) | (col("next") <= ts + self._patience)
        joined_df = checkouts_df.withColumn("slice", bucket).join(
            purchase_bounds_df, [CLIENT_COLUMN, "slice"], "left"
        )
        return joined_df.filter(~is_paid.eqNullSafe(True)).select(*checkouts_df.columns)
