"""Data-driven attribution, trained on both converting and non-converting journeys.

A logistic regression estimates each channel's lift: how much its presence in a journey raises the log-odds of a
purchase. Lifts are observational associations, not experimental results. An order's baseline purchase probability
is credited to direct, and the remainder to its channels in proportion to their lifts, which is their
Aumann-Shapley value under this model.
"""

from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    sort_array,
    when,
)

from shoptrail.functions.channels import DIRECT, is_marketing
from shoptrail.functions.events import CLIENT_COLUMN, PURCHASE, is_event
from shoptrail.models.logistic import fit_logistic_regression, sigmoid
from shoptrail.operators.attribution import LOOKBACK, channel_touch_ranges
from shoptrail.operators.journeys import Journeys
from shoptrail.operators.keys import join_lookup
from shoptrail.operators.staging import add_pushdown_barrier
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize


@dataclass(frozen=True)
class ChannelLifts:
    """The baseline log-odds of a purchase without marketing, and a table of the additive `lift` per `channel`."""

    baseline: float
    by_channel: DataFrame


def _journey_channels(events_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Return one row per distinct marketing channel in each client's journey, plus one row with a null channel.

    A journey is the lookback window ending at the client's first purchase, or at its last event if `bought` is false.
    """
    first_purchase_ts = F.min(when(is_event(PURCHASE), col("ts")))
    journey_ends_df = events_df.groupBy(CLIENT_COLUMN).agg(
        first_purchase_ts.isNotNull().alias("bought"),
        coalesce(first_purchase_ts, F.max("ts")).alias("end"),
    )
    touch_ranges_df = channel_touch_ranges(
        add_pushdown_barrier(events_df, "channel").filter(is_marketing()), lookback
    )
    in_journey = (col("first") <= col("end")) & (col("last") >= col("end") - lookback)
    channels_df = (
        join_lookup(touch_ranges_df, journey_ends_df, [CLIENT_COLUMN])
        .filter(in_journey)
        .select(CLIENT_COLUMN, "bought", "channel")
        .distinct()
    )
    return channels_df.unionByName(
        journey_ends_df.drop("end"), allowMissingColumns=True
    )


def fit_channel_lifts(
    events_df: DataFrame, lookback: timedelta = LOOKBACK
) -> ChannelLifts:
    """Fit a non-negative lift for each channel. Regularization shrinks the lifts of rare channels toward 0.

    Journeys with the same channels and outcome become one weighted example, encoded as a sparse vector of channels.
    """
    channels = sort_array(collect_list("channel")).alias("channels")
    journeys_df = (
        _journey_channels(events_df, lookback)
        .groupBy(CLIENT_COLUMN, "bought")
        .agg(channels)
    )
    examples = journeys_df.groupBy(
        "channels", col("bought").cast("double").alias("label")
    )
    examples = materialize(
        examples.agg(count("*").cast("double").alias("weight")), "journey-patterns"
    )
    num_channels = examples.select(explode("channels")).distinct().count()
    encoder = CountVectorizer(
        inputCol="channels", outputCol="features", vocabSize=max(num_channels, 1)
    ).fit(examples)
    baseline, lifts = fit_logistic_regression(
        encoder.transform(examples), num_channels, sparse=True
    )
    lifts_table = pa.table(
        {
            "channel": pa.array(encoder.vocabulary, pa.string()),
            "lift": pa.array(lifts, pa.float64()),
        }
    )
    return ChannelLifts(baseline, events_df.sparkSession.createDataFrame(lifts_table))


def allocate_order_credit(journeys: Journeys, lifts: ChannelLifts) -> DataFrame:
    """Split each order into one row for direct and one per marketing channel, with shares that sum to 1."""
    lift = col("lift")
    total_lift = col("total_lift")
    purchase_prob = sigmoid(lifts.baseline + total_lift)
    baseline_prob = sigmoid(lit(lifts.baseline))
    incremental_prob = when(
        lift > 0, (purchase_prob - baseline_prob) * lift / total_lift
    ).otherwise(0.0)
    added_prob = when(is_marketing(), incremental_prob).otherwise(baseline_prob)
    return (
        journeys.marketing_only()
        .by_channel()
        .unionByName(journeys.orders.withColumn("channel", lit(DIRECT)))
        .join(lifts.by_channel, "channel", "left")
        .fillna(0.0, ["lift"])
        .withColumn(
            "total_lift", F.sum(lift).over(Window.partitionBy("transaction_id"))
        )
        .select(
            "transaction_id",
            "purchase_date",
            "channel",
            exp(lift).alias("odds_ratio"),
            added_prob.alias("added_probability"),
            (added_prob / purchase_prob).alias("share"),
            (added_prob / purchase_prob * coalesce("revenue", lit(0))).alias(
                "attributed_revenue"
            ),
        )
    )


def learned_attribution(
    events_df: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Fit channel lifts on all clients and use them to attribute every order.

    A purchase event's own channel is ignored to avoid target leakage. It is often the payment provider redirecting
    the buyer back, which predicts a purchase perfectly without causing it.
    """
    events_df = events_df.withColumn(
        "channel", when(is_event(PURCHASE), DIRECT).otherwise(col("channel"))
    )
    journeys, lifts = run_concurrently(
        events_df.sparkSession,
        lambda: Journeys.of(events_df, lookback),
        lambda: fit_channel_lifts(events_df, lookback),
    )
    return allocate_order_credit(journeys, lifts)
