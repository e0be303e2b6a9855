"""Hourly event volume forecast: the typical total of similar days, distributed by the typical hourly profile."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_trunc,
    datediff,
    explode,
    least,
    lit,
    percentile,
    timestamp_add,
    to_date,
    try_divide,
    weekday,
    when,
)

from shoptrail.functions.agents import DEVICES, is_bot
from shoptrail.functions.times import DAY, HOUR, start_of_day
from shoptrail.sources.scratch import materialize

HALF_LIFE_DAYS = 14
# Weight of a weekday when forecasting a weekend day's total, or vice versa, relative to a day of the same type.
OTHER_DAY_TYPE_WEIGHT = 0.05


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def weight_to_frequency(weight: Column) -> Column:
    """Convert a weight of at most 1 to the integer frequency `percentile` requires. Positive weights stay positive."""
    return ceil(weight * 1e9)


def day_reliability_weight(
    day_events: Column, baseline_events: Column | float | None
) -> Column:
    """Down-weight days below the baseline volume, such as those with only clock-skewed or late-arriving events."""
    return least(day_events / baseline_events, lit(1.0)) ** 2


def forecast_hourly_volume(labelled_events: DataFrame, day: date) -> DataFrame:
    """Return actual and forecast non-bot event counts per hour of `day` and device, using all earlier days.

    A day's weight decays with age and with its shortfall from a recent baseline volume. The daily total is the
    weighted median, favouring days of the same type (weekday or weekend) as `day`. It is distributed by the
    weighted mean share of each hour and device, so a day with a traffic spike counts no more than any other.
    """
    hourly_counts = materialize(
        labelled_events.filter((col("ts") < start_of_day(day + DAY)) & ~is_bot())
        .groupBy(date_trunc("hour", "ts").alias("hour_start"), "device")
        .agg(count("*").alias("events")),
        "hourly-volume",
    )
    history = hourly_counts.filter(col("hour_start") < start_of_day(day)).withColumn(
        "day", to_date("hour_start")
    )
    daily_totals = history.groupBy("day").agg(F.sum("events").alias("day_events"))
    recency_weight = 0.5 ** (datediff(lit(day), "day") / HALF_LIFE_DAYS)
    baseline_events = daily_totals.agg(
        percentile("day_events", 0.75, weight_to_frequency(recency_weight**2))
    ).first()[0]
    daily_totals = daily_totals.withColumn(
        "weight",
        recency_weight * day_reliability_weight(col("day_events"), baseline_events),
    )
    day_type_weight = when(is_weekend("day") == is_weekend(lit(day)), 1.0).otherwise(
        OTHER_DAY_TYPE_WEIGHT
    )
    expected_total = percentile(
        "day_events", 0.5, weight_to_frequency(col("weight") * day_type_weight)
    )
    scale_factor = daily_totals.agg(
        try_divide(expected_total, F.sum("weight"))
    ).first()[0]
    forecast = (
        history.join(daily_totals, "day")
        .groupBy(
            timestamp_add("hour", F.hour("hour_start"), lit(start_of_day(day))).alias(
                "hour_start"
            ),
            "device",
        )
        .agg(
            (
                F.sum(col("weight") * col("events") / col("day_events")) * scale_factor
            ).alias("expected_events")
        )
    )
    hour_starts = [start_of_day(day) + hour * HOUR for hour in range(24)]
    return (
        labelled_events.sparkSession.range(1)
        .select(explode(lit(hour_starts)).alias("hour_start"))
        .withColumn("device", explode(lit(list(DEVICES))))
        .join(
            hourly_counts.withColumnRenamed("events", "actual_events"),
            ["hour_start", "device"],
            "left",
        )
        .join(forecast, ["hour_start", "device"], "left")
        .fillna(0)
    )
