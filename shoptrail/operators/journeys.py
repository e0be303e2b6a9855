"""Customer journeys: orders and the touches that led to them.

The input comes from `staging.prepare_report_events`. An order's touches are all of its client's events in the
lookback window ending at the order time. Both bounds are inclusive, so the purchase itself is always a touch.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from shoptrail.functions.channels import is_marketing
from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.functions.measures import Measures, money_sum, row_count, sum_measure
from shoptrail.functions.times import DAY, HOUR, MICROSECOND
from shoptrail.operators.attribution import LOOKBACK, channel_touch_ranges
from shoptrail.operators.keys import join_lookup
from shoptrail.operators.staging import add_pushdown_barrier, get_purchase_events
from shoptrail.operators.timeline import with_lookback_measures
from shoptrail.session import get_shuffle_partitions
from shoptrail.sources.scratch import materialize


def unique_orders(events: DataFrame) -> DataFrame:
    """Keep the earliest purchase per transaction id, breaking ties by highest revenue, then smallest client id."""
    revenue = col("revenue")
    precedence = struct(
        col("ts").alias("order_ts"), revenue.isNull(), -revenue, CLIENT_COLUMN, revenue
    )
    return (
        add_pushdown_barrier(get_purchase_events(events), "transaction_id", "revenue")
        .filter(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.min(precedence).alias("first"))
        .withColumn("purchase_date", to_date("first.order_ts"))
        .select(
            "transaction_id",
            f"first.{CLIENT_COLUMN}",
            "first.order_ts",
            "purchase_date",
            "first.revenue",
        )
    )


def touches_in_lookback(
    events: DataFrame, orders: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Count events that may fall in an order's lookback window, as `copies` per key, timestamp and channel."""
    order_ranges = orders.groupBy(*keys).agg(
        F.min("order_ts").alias("first"), F.max("order_ts").alias("last")
    )
    touches = (
        join_lookup(events.select(*keys, "ts", "channel"), order_ranges, keys)
        .filter(col("ts").between(col("first") - lookback, col("last")))
        .groupBy(*keys, "ts", "channel")
        .agg(count("*").alias("copies"))
    )
    return materialize(touches, "touches")


@dataclass(frozen=True)
class Journeys:
    """Orders and their buyers' touches, held as two narrow tables that can be reused across reports."""

    orders: DataFrame
    touches: DataFrame
    lookback: timedelta

    @classmethod
    def of(cls, events: DataFrame, lookback: timedelta = LOOKBACK) -> "Journeys":
        orders = materialize(unique_orders(events), "orders")
        return cls(
            orders,
            touches_in_lookback(events, orders, [CLIENT_COLUMN], lookback),
            lookback,
        )

    def marketing_only(self) -> "Journeys":
        """Return a copy with the same orders and with direct touches filtered out."""
        return replace(self, touches=self.touches.filter(is_marketing()))

    def measure(self, measures: Measures) -> DataFrame:
        """Return the orders with `measures` aggregated over their touches."""
        return with_lookback_measures(
            self.touches,
            self.orders,
            [CLIENT_COLUMN],
            "order_ts",
            self.lookback,
            measures,
        )

    def measure_by_channel(self, measures: Measures) -> DataFrame:
        """Return one row per order and channel that touched it, with `measures` over that channel's touches."""
        return with_lookback_measures(
            self.touches,
            self.by_channel(),
            ["channel", CLIENT_COLUMN],
            "order_ts",
            self.lookback,
            measures,
        )

    def by_channel(self) -> DataFrame:
        """Return one row per order and `channel` that touched it."""
        # Join channels to hourly buckets per client first, so that the order-to-channel fan-out for a
        # skewed client is spread across many tasks.
        hourly_orders = self.orders.withColumn("hour", date_trunc("hour", "order_ts"))
        overlaps = (col("since") < col("hour") + HOUR) & (col("until") >= col("hour"))
        client_hours = hourly_orders.select(CLIENT_COLUMN, "purchase_date", "hour")
        candidates = materialize(
            self._with_influences(client_hours).filter(overlaps).drop("purchase_date"),
            "hourly-channels",
        )
        return (
            hourly_orders.repartition(
                get_shuffle_partitions(hourly_orders.sparkSession),
                CLIENT_COLUMN,
                "hour",
            )
            .join(candidates.hint("merge"), [CLIENT_COLUMN, "hour"])
            .filter(col("order_ts").between(col("since"), col("until")))
            .select(*self.orders.columns, "channel")
        )

    def daily_totals_by_channel(self) -> DataFrame:
        """Aggregate the `orders` and `revenue` that each channel touched per `purchase_date`.

        Avoids joining orders to channels: a client's total for an interval is its daily running total
        at the end of the interval minus the running total just before its start.
        """
        day = col("purchase_date")
        is_end = col("is_end")
        end_of_day = day.cast("timestamp") + (DAY - MICROSECOND)
        boundary_ts = when(is_end, least("until", end_of_day)).otherwise(
            col("since") - MICROSECOND
        )
        intervals = self._with_influences(self.orders.select(CLIENT_COLUMN, day))
        boundaries = intervals.withColumn("is_end", explode(lit([False, True])))

        def apply_sign(name: str) -> Column:
            return when(is_end, col(name)).otherwise(-col(name))

        sales = self.orders.withColumnRenamed("order_ts", "ts")
        running_totals = {"orders": row_count(), "revenue": sum_measure("revenue")}
        return (
            with_lookback_measures(
                sales,
                boundaries,
                [CLIENT_COLUMN, "purchase_date"],
                boundary_ts,
                DAY,
                running_totals,
            )
            .groupBy(day, "channel")
            .agg(
                F.sum(apply_sign("orders")).alias("orders"),
                money_sum(apply_sign("revenue")).alias("revenue"),
            )
            .filter(col("orders") > 0)
        )

    def _with_influences(self, time_buckets: DataFrame) -> DataFrame:
        """Join each distinct time bucket to its client's attribution intervals that overlap its `purchase_date`.

        Joining on client and day spreads a skewed client across tasks. The partition count is set explicitly
        because adaptive query execution would otherwise coalesce the partitions based on the small input size.
        """
        join_keys = [CLIENT_COLUMN, "purchase_date"]
        days = explode(sequence(to_date("since"), to_date("until")))
        repartitioned = time_buckets.repartition(
            get_shuffle_partitions(time_buckets.sparkSession), *join_keys
        ).distinct()
        return repartitioned.join(
            self._influence().withColumn("purchase_date", days).hint("merge"), join_keys
        )

    def _influence(self) -> DataFrame:
        """Return the attribution intervals, `since` to `until`, per client and channel.

        These are the disjoint intervals during which an order would count as touched by the channel.
        """
        until = col("last") + self.lookback
        previous_until = lag(until).over(
            Window.partitionBy(CLIENT_COLUMN, "channel").orderBy("first")
        )
        since = greatest("first", previous_until + MICROSECOND)
        touch_ranges = channel_touch_ranges(self.touches, self.lookback)
        return touch_ranges.select(
            CLIENT_COLUMN, "channel", since.alias("since"), until.alias("until")
        )
