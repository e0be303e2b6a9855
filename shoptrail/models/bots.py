"""Behavioural bot detection: train on self-declared bots to find those that spoof a browser user agent."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    sin,
    when,
    xxhash64,
)

from shoptrail.functions.agents import is_bot
from shoptrail.functions.events import (
    CLIENT_COLUMN,
    PAGE_VIEW,
    is_event,
    unified_client,
)
from shoptrail.functions.times import SECOND, elapsed
from shoptrail.models.logistic import fit_logistic
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize


def _feature_aggregates() -> dict[str, Column]:
    """Return the per-client feature aggregations. No feature uses the user agent or the text of an id."""
    event_count = count("*")
    duration_seconds = coalesce(elapsed(F.min("ts"), F.max("ts"), SECOND), lit(0.0))
    log_mean_gap = log1p(duration_seconds / greatest(event_count - 1, lit(1)))
    hour_angle = hour("ts") * (math.pi / 12)
    features = {
        "activity": log(event_count),
        "single_event": (event_count == 1).cast("int"),
        "duration": log1p(duration_seconds),
        "pause": log_mean_gap,
        "pause_squared": log_mean_gap * log_mean_gap,
        "morning": coalesce(avg(sin(hour_angle)), lit(0.0)),
        "night": coalesce(avg(cos(hour_angle)), lit(0.0)),
    }
    conditions = {
        "acts": ~is_event(PAGE_VIEW),
        "is_referred": col("referrer") != "",
        "sends_payload": isnotnull("event_data"),
        "has_parameters": col("page_url").contains("?"),
    }
    for name, condition in conditions.items():
        features[f"ever_{name}"] = (count_if(condition) > 0).cast("int")
        features[f"often_{name}"] = count_if(condition) / event_count
    return features


def score_bot_behaviour(events: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return each client's `declared_bot` flag and a `score` for how bot-like its behaviour is.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the others. A client's
    own label therefore never leaks into its score, and a high score without the flag suggests an undeclared bot.
    """
    if num_folds < 2:
        raise ValueError(
            f"holding clients out takes at least two folds, not {num_folds}"
        )
    features = _feature_aggregates()
    fold = col("fold")
    client_features = materialize(
        events.filter(unified_client().isNotNull())
        .groupBy(unified_client().alias(CLIENT_COLUMN))
        .agg(
            F.max(is_bot()).alias("declared_bot"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .withColumn("fold", pmod(xxhash64(CLIENT_COLUMN), num_folds)),
        "behaviour-features",
    )
    fit = partial(fit_logistic, features=list(features), label="declared_bot")
    models = run_concurrently(
        events.sparkSession,
        *(
            partial(fit, client_features.filter(fold != holdout))
            for holdout in range(num_folds)
        ),
    )
    score = coalesce(
        *(
            when(fold == holdout, model.probability())
            for holdout, model in enumerate(models)
        )
    )
    return client_features.select(CLIENT_COLUMN, "declared_bot", score.alias("score"))
