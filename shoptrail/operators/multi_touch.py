"""Multi-touch revenue attribution that avoids joining every order to each of its marketing touches.

The first pass aggregates each order's lookback window to compute its credit per touch. The second pass
sums those credit rates for each touch over the orders that follow it within the lookback duration.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from shoptrail.functions.channels import DIRECT
from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.functions.measures import (
    Measures,
    max_measure,
    row_count,
    min_measure,
    sum_measure,
)
from shoptrail.functions.times import DAY, to_micros, time_bucket
from shoptrail.operators.journeys import Journeys
from shoptrail.operators.timeline import with_lookback_measures
from shoptrail.sources.scratch import materialize

# Share given to each of the first and last touches in the position-based model; middle touches split the rest.
ENDPOINT_SHARE = 0.4

CREDIT_COLUMNS = ("linear_revenue", "decay_revenue", "position_revenue")


@dataclass(frozen=True)
class _ExponentialSum:
    """Exponentially weighted sum over a lookback window. Weights double every `doubling`, reaching 1 at its end.

    To avoid overflow, weights are computed relative to the start of each `lookback`-wide time bucket. A window
    overlaps one even and one odd bucket, so the two are summed separately and rescaled afterwards.
    """

    lookback: timedelta
    doubling: timedelta

    def measures(self, value: Column) -> Measures:
        is_even = self._in_even_period(col("ts"))
        weighted_value = value * self._growth(col("ts"))
        return {
            "even": sum_measure(when(is_even, weighted_value)),
            "odd": sum_measure(when(~is_even, weighted_value)),
        }

    def result(self, window_end: Column) -> Column:
        even_sum = coalesce("even", lit(0.0))
        odd_sum = coalesce("odd", lit(0.0))
        scale = 0.5 ** (self.lookback / self.doubling)
        total = when(
            self._in_even_period(window_end), even_sum + odd_sum * scale
        ).otherwise(odd_sum + even_sum * scale)
        return total / self._growth(window_end)

    def _in_even_period(self, ts: Column) -> Column:
        return time_bucket(ts, self.lookback) == time_bucket(ts, 2 * self.lookback)

    def _growth(self, ts: Column) -> Column:
        return F.pow(
            2.0,
            (unix_micros(ts) - time_bucket(ts, self.lookback))
            / to_micros(self.doubling),
        )


def _compute_order_credit_rates(journeys: Journeys, half_life: timedelta) -> DataFrame:
    """Compute each order's first and last channel, and each model's credit per touch or per unit of weight."""
    decay_sum = _ExponentialSum(journeys.lookback, half_life)
    touch_sort_key = struct("ts", "channel")
    measures = {
        "touches": row_count(),
        "first": min_measure(touch_sort_key),
        "last": max_measure(touch_sort_key),
    }
    revenue = coalesce(col("revenue").cast("double"), lit(0.0))
    touch_count = col("touches")
    inner_share = when(
        touch_count > 2, (1 - 2 * ENDPOINT_SHARE) / (touch_count - 2)
    ).otherwise(1 / touch_count)
    return journeys.measure({**measures, **decay_sum.measures(lit(1.0))}).select(
        CLIENT_COLUMN,
        col("order_ts").alias("ts"),
        touch_count,
        revenue.alias("revenue"),
        array("first.channel", "last.channel").alias("ends"),
        (revenue / touch_count).alias("per_touch"),
        (revenue / when(touch_count > 0, decay_sum.result(col("order_ts")))).alias(
            "per_weight"
        ),
        (revenue * inner_share).alias("per_inner_touch"),
    )


def _compute_touch_credits(
    journeys: Journeys, credit_rates: DataFrame, half_life: timedelta
) -> DataFrame:
    """Sum each touch's credit from subsequent orders, excluding the first- and last-touch adjustment."""
    decay_sum = _ExponentialSum(journeys.lookback, -half_life)
    window_end = col("ts") + journeys.lookback
    measures = {
        "linear_revenue": sum_measure("per_touch"),
        "position_revenue": sum_measure("per_inner_touch"),
        **decay_sum.measures(col("per_weight")),
    }
    touch_credits = with_lookback_measures(
        credit_rates,
        journeys.touches,
        [CLIENT_COLUMN],
        window_end,
        journeys.lookback,
        measures,
    )
    return touch_credits.withColumn(
        "decay_revenue",
        decay_sum.result(window_end) * 0.5 ** (journeys.lookback / half_life),
    )


def compute_multi_touch_attribution(
    journeys: Journeys, half_life: timedelta = DAY
) -> DataFrame:
    """Compute revenue per channel by splitting each order across its distinct marketing touches.

    The linear model splits revenue equally. The time-decay model halves a touch's weight for every
    `half_life` before the order. The position-based model favours the first and last touches. Orders
    with no marketing touches are attributed to the direct channel.
    """
    journeys = journeys.marketing_only()
    credit_rates = materialize(
        _compute_order_credit_rates(journeys, half_life), "touch-prices"
    )
    touch_count = col("touches")
    revenue = col("revenue")
    endpoint_adjustment = (revenue * ENDPOINT_SHARE - col("per_inner_touch")).alias(
        "position_revenue"
    )
    direct_columns = {
        "channel": lit(DIRECT),
        "orders": lit(1),
        **dict.fromkeys(CREDIT_COLUMNS, revenue),
    }
    contributions = (
        _compute_touch_credits(
            journeys, credit_rates.filter(touch_count > 0), half_life
        ).select("channel", *CREDIT_COLUMNS),
        credit_rates.filter(touch_count > 2).select(
            explode("ends").alias("channel"), endpoint_adjustment
        ),
        credit_rates.filter(touch_count.isNull())
        .withColumns(direct_columns)
        .select(*direct_columns),
        journeys.daily_totals_by_channel().select("channel", "orders"),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), contributions)
        .groupBy("channel")
        .agg(*(F.sum(name).alias(name) for name in ("orders", *CREDIT_COLUMNS)))
        .filter(col("orders") > 0)
    )
