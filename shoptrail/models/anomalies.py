"""Detect feed incidents: hours in which a channel or device deviates from its own baseline.

Fixed thresholds apply to the whole feed, so they miss failures in a single channel or device and alert
constantly where a high rate is normal. Here each series gets its own baseline and noise estimate. Both use
medians or quartiles, so incidents do not skew them. Every channel is a series, and the less data it has,
the more its baseline is shrunk toward the feed-wide baseline.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_trunc,
    explode,
    greatest,
    hour,
    inline,
    isnull,
    lit,
    log,
    percentile,
    sequence,
    signum,
    sqrt,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.functions.measures import max_measure, row_count, sum_measure
from shoptrail.functions.times import HOUR, to_utc
from shoptrail.models.forecast import (
    weight_to_frequency,
    is_weekend,
    day_reliability_weight,
)
from shoptrail.operators.sessions import sessionize
from shoptrail.operators.validation import ValidationRules
from shoptrail.sources.scratch import materialize

ALL_VALUES = "(all)"

# Hours at least this many standard deviations from expected, and at most this far apart, form one incident.
HOURLY_SCORE_THRESHOLD = 2.0
MAX_INCIDENT_GAP = 3 * HOUR

# 75% of normally distributed values lie within this many standard deviations of the mean.
_ABS_NORMAL_UPPER_QUARTILE = 1.15

_SERIES_KEYS = ("channel", "device")
_SIGNAL_KEYS = (*_SERIES_KEYS, "metric")


def _monitored_rates(rules: ValidationRules) -> dict[str, tuple[Column, float]]:
    """Map each monitored rate to its event predicate and validation threshold."""
    return {
        "null_timestamps": (isnull("ts"), 0.0),
        "null_event_names": (isnull("event_name"), 0.0),
        "null_clients": (isnull(CLIENT_COLUMN), rules.max_null_client_share),
        "null_referrers": (isnull("referrer"), rules.max_null_referrer_share),
        "bot_events": (rules.is_bot(), rules.max_bot_share),
    }


def _is_feed_total() -> Column:
    return (col("channel") == ALL_VALUES) & (col("device") == ALL_VALUES)


def _build_hourly_series(
    events_df: DataFrame, rules: ValidationRules, now: datetime
) -> DataFrame:
    """Aggregate by load hour, channel and device, with subtotals, from the first load to the last complete hour.

    Missing hours are zero-filled. A day with no data at all is a single outage, so it is filled only for the
    feed total.
    """
    revenue = col("revenue").cast("double")
    aggregations = {
        "events": count("*"),
        "revenue": F.sum(revenue),
        "revenue_squares": F.sum(revenue * revenue),
        **{
            name: count_if(condition)
            for name, (condition, _) in _monitored_rates(rules).items()
        },
    }
    end = to_utc(now).replace(minute=0, second=0, microsecond=0)
    loaded_df = events_df.filter(col("loaded_at") < end).withColumn(
        "hour_start", date_trunc("hour", "loaded_at")
    )
    hourly_df = loaded_df.groupBy("hour_start", *_SERIES_KEYS).agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    series_df = materialize(hourly_df, "hourly-feed")
    first_hour_micros, active_days = series_df.agg(
        F.min(unix_micros("hour_start")), collect_set(to_date("hour_start"))
    ).first()
    for name in _SERIES_KEYS:
        series_df = series_df.withColumn(name, explode(array(name, lit(ALL_VALUES))))

    start = timestamp_micros(lit(first_hour_micros).cast("long"))
    all_days = sequence(to_date(start), lit(end.date()))
    day_start = col("day").cast("timestamp")
    hour_spine_df = (
        series_df.select(*_SERIES_KEYS)
        .distinct()
        .withColumn(
            "day", explode(when(_is_feed_total(), all_days).otherwise(lit(active_days)))
        )
        .select(
            *_SERIES_KEYS,
            explode(sequence(day_start, day_start + 23 * HOUR, lit(HOUR))).alias(
                "hour_start"
            ),
        )
        .filter(col("hour_start").between(start, end - HOUR))
    )
    return (
        series_df.unionByName(hour_spine_df, allowMissingColumns=True)
        .groupBy("hour_start", *_SERIES_KEYS)
        .agg(*(coalesce(F.sum(name), lit(0.0)).alias(name) for name in aggregations))
    )


def _build_seasonal_baseline(series_df: DataFrame) -> DataFrame:
    """Return each hour's typical feed-wide event count (`rhythm`) and the `weight` its day gets in all estimates."""
    feed_df = series_df.filter(_is_feed_total())
    feed_df = feed_df.withColumn(
        "day_events", F.sum("events").over(Window.partitionBy(to_date("hour_start")))
    )
    p75_daily_events = (
        feed_df.filter(col("events") > 0).agg(percentile("day_events", 0.75)).first()[0]
    )
    hour_window = Window.partitionBy(hour("hour_start"))
    hour_day_type_window = Window.partitionBy(
        hour("hour_start"), is_weekend("hour_start")
    )
    has_enough_history = F.sum("weight").over(hour_day_type_window) > 2 * F.max(
        "weight"
    ).over(hour_day_type_window)
    median_events = _weighted_median("events")
    baseline = when(
        has_enough_history, median_events.over(hour_day_type_window)
    ).otherwise(median_events.over(hour_window))
    weighted_df = feed_df.withColumn(
        "weight",
        weight_to_frequency(
            day_reliability_weight(col("day_events"), p75_daily_events)
        ),
    )
    return weighted_df.select("hour_start", "weight", (baseline + 0.5).alias("rhythm"))


def _weighted_median(value: Column | str) -> Column:
    return percentile(value, 0.5, col("weight"))


def _signals(series_df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Unpivot to one row per series, hour and metric, with the `observed` value and the `exposure` it scales with.

    The exposure is the feed's seasonal baseline for event volume, and event volume for all other metrics. `squares`
    is the sum of squared occurrence sizes, where the size is the order amount for revenue and 1 otherwise.
    """

    def build_signal(
        metric: str,
        limit: float | None = None,
        exposure_column: str = "events",
        squares_column: str = "",
    ) -> Column:
        return struct(
            lit(metric).alias("metric"),
            col(metric).alias("observed"),
            col(squares_column or metric).alias("squares"),
            col(exposure_column).alias("exposure"),
            lit(limit).cast("double").alias("limit"),
        )

    signals = (
        build_signal("events", exposure_column="rhythm"),
        build_signal("revenue", squares_column="revenue_squares"),
        *(
            build_signal(name, limit)
            for name, (_, limit) in _monitored_rates(rules).items()
        ),
    )
    with_baseline_df = series_df.join(
        materialize(_build_seasonal_baseline(series_df), "feed-calendar"), "hour_start"
    )
    return with_baseline_df.select(
        "hour_start", "weight", *_SERIES_KEYS, inline(array(*signals))
    ).filter(col("exposure") > 0)


def _score_hours(signals_df: DataFrame) -> DataFrame:
    """Add the `expected` value and a `score`: the Poisson deviance residual divided by the signal's own spread.

    Each day is smoothed with one pseudo-observation of size `prior_unit` at rate `prior_level`. This prior dominates
    the `level` and `unit` of a sparse series and has little effect on a high-volume one.
    """
    signal_window = Window.partitionBy(*_SIGNAL_KEYS)
    day_window = Window.partitionBy(*_SIGNAL_KEYS, to_date("hour_start"))
    amount = greatest("observed", lit(0.0))
    prior_unit = col("prior_unit")
    daily_amount = F.sum(amount).over(day_window) + prior_unit
    daily_estimates = {
        "level": daily_amount
        / (F.sum("exposure").over(day_window) + prior_unit / col("prior_level")),
        "unit": (F.sum("squares").over(day_window) + prior_unit**2) / daily_amount,
    }
    observed_count = amount / col("unit")
    expected_count = col("expected") / col("unit")
    residual = col("residual")
    deviance = 2 * (
        coalesce(observed_count * log(observed_count / expected_count), lit(0.0))
        - (observed_count - expected_count)
    )
    robust_stddev = (
        percentile(F.abs(residual), 0.75, col("weight")).over(signal_window)
        / _ABS_NORMAL_UPPER_QUARTILE
    )
    return (
        signals_df.withColumns(daily_estimates)
        .withColumns(
            {
                name: _weighted_median(name).over(signal_window)
                for name in daily_estimates
            }
        )
        .withColumn("expected", col("level") * col("exposure"))
        .withColumn(
            "residual", signum(observed_count - expected_count) * sqrt(F.abs(deviance))
        )
        .withColumn("score", residual / greatest(robust_stddev, lit(1.0)))
    )


def _score_all_series(signals_df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Score the feed total with its own means as priors, then every series with the feed's estimates as priors.

    Event volume naturally varies between series, so it uses each series' own mean as the prior level. `noticed`
    is true if the feed total breached a fixed threshold in that hour.
    """
    signal_window = Window.partitionBy(*_SIGNAL_KEYS)
    observed = col("observed")
    total_amount = F.sum(greatest(observed, lit(0.0))).over(signal_window) + 0.5
    mean_priors = {
        "prior_level": total_amount / F.sum("exposure").over(signal_window),
        "prior_unit": (F.sum("squares").over(signal_window) + 0.5) / total_amount,
    }
    feed_scores_df = materialize(
        _score_hours(signals_df.filter(_is_feed_total()).withColumns(mean_priors)),
        "feed-scores",
    )
    # One row per metric, so this is small enough to broadcast.
    pooled_priors_df = feed_scores_df.groupBy("metric").agg(
        F.max("level").alias("prior_level"), F.max("unit").alias("prior_unit")
    )
    prior_level = when(col("metric") == "events", mean_priors["prior_level"]).otherwise(
        col("prior_level")
    )
    is_revenue_drop = (col("metric") == "revenue") & (
        observed < (1 - rules.max_revenue_drop) * col("expected")
    )
    breaches_limit = coalesce(
        is_revenue_drop | (observed > col("limit") * col("exposure")), lit(False)
    )
    scored_df = _score_hours(
        signals_df.join(broadcast(pooled_priors_df), "metric").withColumn(
            "prior_level", prior_level
        )
    )
    return scored_df.join(
        feed_scores_df.select("hour_start", "metric", breaches_limit.alias("noticed")),
        ["hour_start", "metric"],
    )


def detect_feed_incidents(
    events_df: DataFrame,
    now: datetime,
    rules: ValidationRules = ValidationRules(),
    min_score: float = 6.0,
    min_change: float = 0.2,
) -> DataFrame:
    """Find periods in which a channel or device had anomalous volume, revenue, null rates or bot traffic.

    Every complete load hour before `now` is scored, so a feed that has just stopped is also detected. An incident
    is reported if its combined score is at least `min_score` standard deviations and its relative change from the
    expected value is at least `min_change`. `missed_by_fixed_limits` is true if the feed-wide thresholds in `rules`
    did not catch it.
    """
    observed = col("observed")
    expected = col("expected")
    score = col("score")
    series_df = materialize(
        _build_hourly_series(events_df, rules, now), "hourly-series"
    )
    anomalous_hours_df = (
        _score_all_series(_signals(series_df, rules), rules)
        .filter(F.abs(score) >= HOURLY_SCORE_THRESHOLD)
        .withColumns(
            {
                "direction": when(score > 0, "high").otherwise("low"),
                "ts": col("hour_start"),
            }
        )
    )
    measures = {name: sum_measure(name) for name in ("observed", "expected", "score")}
    measures |= {"hours": row_count(), "noticed": max_measure("noticed")}
    # The fixed thresholds only detect rate increases and revenue drops.
    is_monitored_direction = (col("direction") == "low") == (col("metric") == "revenue")
    return (
        sessionize(
            anomalous_hours_df,
            measures,
            MAX_INCIDENT_GAP,
            keys=(*_SIGNAL_KEYS, "direction"),
        )
        .withColumn("score", F.abs(score) / sqrt("hours"))
        .filter(
            (score >= min_score) & (F.abs(observed - expected) >= min_change * expected)
        )
        .select(
            *_SIGNAL_KEYS,
            "direction",
            col("session_start").alias("started_at"),
            (col("session_end") + HOUR).alias("ended_at"),
            col("hours").alias("unusual_hours"),
            observed,
            expected,
            score,
            (~(col("noticed") & is_monitored_direction)).alias(
                "missed_by_fixed_limits"
            ),
        )
    )
