"""Purchase propensity scores for recently active clients.

The model is trained on earlier cutoffs whose outcomes are already known. Features come from the week
before each cutoff, and the label is whether the client purchased in the days after it.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    when,
)

from shoptrail.functions.agents import is_bot
from shoptrail.functions.events import (
    ADD_TO_CART,
    CHECKOUT_START,
    CLIENT_COLUMN,
    EMAIL_SIGNUP,
    PURCHASE,
    is_event,
)
from shoptrail.functions.times import DAY, WEEK, elapsed, to_utc
from shoptrail.models.logistic import fit_logistic
from shoptrail.sources.scratch import materialize

PREDICTION_HORIZON = 3 * DAY


def _feature_aggregates(
    is_before_cutoff: Column, lookback: timedelta
) -> dict[str, Column]:
    """Return per-client feature aggregations over pre-cutoff events. Event age is scaled to 0-1 over `lookback`."""
    age = when(is_before_cutoff, elapsed("ts", "cutoff", lookback))

    def count_events(condition: Column) -> Column:
        return count_if(is_before_cutoff & condition)

    def has_event(condition: Column) -> Column:
        return (count_events(condition) > 0).cast("int")

    def recency_score(event_name: str) -> Column:
        return coalesce(F.max(when(is_event(event_name), exp(-2.5 * age))), lit(0.0))

    active_period_bitmask = bit_or(F.pow(2, floor(7 * age)).cast("int"))
    return {
        "activity": log1p(count(age)),
        "regularity": log(bit_count(active_period_bitmask)),
        "absence": F.min(age),
        "log_absence": log(F.min(age) + 0.01),
        "carts": log1p(count_events(is_event(ADD_TO_CART))),
        "filled_cart": has_event(is_event(ADD_TO_CART)),
        "began_checkout": has_event(is_event(CHECKOUT_START)),
        "bought_before": has_event(is_event(PURCHASE)),
        "signed_up": has_event(is_event(EMAIL_SIGNUP)),
        "fresh_cart": recency_score(ADD_TO_CART),
        "fresh_purchase": recency_score(PURCHASE),
        "on_mobile": has_event(col("device") == "mobile"),
        "declared_bot": has_event(is_bot()),
    }


def purchase_propensity(
    events: DataFrame,
    cutoff: datetime,
    horizon: timedelta = PREDICTION_HORIZON,
    lookback: timedelta = WEEK,
    num_snapshots: int = 2,
) -> DataFrame:
    """Score clients active in the `lookback` before `cutoff` by their probability of purchasing within `horizon`.

    Events at or after the cutoff are not read. Training uses `num_snapshots` earlier cutoffs, one day apart.
    """
    cutoff = to_utc(cutoff)
    training_cutoffs = [
        cutoff - horizon - offset * DAY for offset in range(num_snapshots)
    ]
    ts, snapshot_cutoff = col("ts"), col("cutoff")
    is_before_cutoff = ts < snapshot_cutoff
    is_conversion = (
        ~is_before_cutoff & (ts < snapshot_cutoff + horizon) & is_event(PURCHASE)
    )
    features = _feature_aggregates(is_before_cutoff, lookback)
    client_features = materialize(
        events.filter((ts >= min(training_cutoffs) - lookback) & (ts < cutoff))
        .withColumn("cutoff", explode(lit([cutoff, *training_cutoffs])))
        .filter((ts >= snapshot_cutoff - lookback) & (is_before_cutoff | is_conversion))
        .groupBy("cutoff", CLIENT_COLUMN)
        .agg(
            count_if(is_before_cutoff).alias("recent_events"),
            F.max(is_conversion).alias("buys"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .filter(col("recent_events") > 0),
        "propensity-features",
    )
    model = fit_logistic(
        client_features.filter(snapshot_cutoff < cutoff), list(features), "buys"
    )
    return client_features.filter(snapshot_cutoff == cutoff).select(
        CLIENT_COLUMN, "recent_events", model.probability().alias("score")
    )
