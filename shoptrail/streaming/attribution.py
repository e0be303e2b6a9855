"""Incremental updates to the attribution table, with no limit on how late purchases and touches can arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull

from shoptrail.functions.events import CLIENT_COLUMN, is_traceable
from shoptrail.functions.times import to_micros, time_bucket
from shoptrail.operators.attribution import (
    LOOKBACK,
    channel_touch_ranges,
    attribute_stored_purchases,
    distinct_purchases,
    latest_per_transaction,
    merge_duplicate_purchases,
)
from shoptrail.operators.keys import join_lookup
from shoptrail.operators.staging import label_events
from shoptrail.schemas import (
    ATTRIBUTION_SCHEMA,
    COUNT,
    DATE,
    MONEY,
    STRING,
    TIMESTAMP,
    columns,
)
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import KeyedTable, Table
from shoptrail.streaming.arrivals import StreamingJob


class _SortedRunTable(Table):
    """A table of touch ranges that compacts to one row per client, channel and period across batches."""

    def _condensed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(CLIENT_COLUMN, "channel", "period").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )


class LiveAttribution:
    """One row per transaction id, updated whenever a late touch or a resent purchase affects it.

    Lateness is unbounded, so history is stored in tables rather than in streaming state: one for purchases
    and one for touches aggregated by `channel_touch_ranges`. Each batch re-attributes only the purchases
    that its events can affect, and reads only the period partitions they need.
    """

    INPUT = (
        "client_id",
        "clientid",
        "ts",
        "event_name",
        "event_data",
        "page_url",
        "referrer",
        "loaded_at",
    )
    HAS_WATERMARK = False

    _RUNS = columns(
        unified_client=STRING,
        channel=STRING,
        first=TIMESTAMP,
        last=TIMESTAMP,
        period=COUNT,
    )
    _PURCHASES = columns(
        unified_client=STRING,
        ts=TIMESTAMP,
        transaction_id=STRING,
        revenue=MONEY,
        period=COUNT,
    )
    _TRANSACTIONS = columns(*ATTRIBUTION_SCHEMA, latest_date=DATE)

    def __init__(self, spark: SparkSession, path: str, lookback: timedelta = LOOKBACK):
        self._runs = _SortedRunTable(spark, f"{path}/runs", self._RUNS, ["period"])
        self._purchases = Table(spark, f"{path}/purchases", self._PURCHASES, ["period"])
        self._transactions = KeyedTable(
            spark, f"{path}/transactions", self._TRANSACTIONS, key=["transaction_id"]
        )
        self._lookback = lookback

    def follow(self, event_stream: DataFrame) -> StreamingJob:
        return StreamingJob(event_stream, self._absorb)

    def read(self) -> DataFrame:
        return self._transactions.read().drop("latest_date")

    def _absorb(self, batch_df: DataFrame, label: str) -> None:
        events_df = label_events(batch_df).filter(is_traceable())
        purchases_df = distinct_purchases(events_df).withColumn(
            "period", time_bucket("ts", self._lookback)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._runs.append_batch(
                channel_touch_ranges(events_df, self._lookback), label
            ),
            lambda: self._purchases.append_batch(purchases_df, label),
        )
        if not self._transactions.has(label):
            self._transactions.upsert(
                self._revised_by(self._runs.written_under(label)), label
            )

    def _revised_by(self, new_ranges_df: DataFrame) -> DataFrame:
        """Recompute the transactions with a purchase, old or new, that the new touch ranges may affect."""
        periods = [
            period for (period,) in new_ranges_df.select("period").distinct().collect()
        ]

        def read_periods(table: Table, *offsets: int) -> DataFrame:
            target_periods = {
                period + offset * to_micros(self._lookback)
                for period in periods
                for offset in offsets
            }
            return table.read().filter(col("period").isin(sorted(target_periods)))

        client_bounds_df = new_ranges_df.groupBy(CLIENT_COLUMN).agg(
            F.min("first").alias("since"), F.max("last").alias("until")
        )
        purchases_df = join_lookup(
            read_periods(self._purchases, 0, 1).filter(isnotnull("transaction_id")),
            client_bounds_df,
            [CLIENT_COLUMN],
        )
        is_affected = col("ts").between(col("since"), col("until") + self._lookback)
        affected_df = materialize(
            purchases_df.filter(is_affected).drop("since", "until", "period"),
            "touched-purchases",
        )
        attributed_df = attribute_stored_purchases(
            affected_df, read_periods(self._runs, -1, 0, 1), self._lookback
        )

        # Touches are append-only, so stored rows can be unioned and merged with the new ones. Each stored row
        # is exploded to both of its dates, which preserves its first purchase date and its latest attribution.
        stored_df = self._transactions.read(
            keys=affected_df.select("transaction_id").distinct()
        )
        stored_df = stored_df.withColumn(
            "purchase_date", explode(array("purchase_date", "latest_date"))
        )
        return latest_per_transaction(
            merge_duplicate_purchases(
                attributed_df.unionByName(stored_df.drop("latest_date"))
            )
        )
