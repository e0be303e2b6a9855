"""Channel attribution and page purchase probability, from Markov chains of converting and non-converting journeys.

The input comes from `staging.prepare_report_events`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from shoptrail.functions.channels import DIRECT, is_marketing
from shoptrail.functions.events import CLIENT_COLUMN, PURCHASE, is_event
from shoptrail.functions.times import time_bucket
from shoptrail.operators.behaviour import session_page_views
from shoptrail.operators.chains import GROUP_SIZE, MarkovChain
from shoptrail.operators.keys import join_lookup
from shoptrail.operators.timeline import TIME_BUCKET_WIDTH, pair_consecutive_steps
from shoptrail.sources.scratch import materialize


def _count_transitions(
    steps: DataFrame, journey_keys: list[str], state_col: str
) -> DataFrame:
    """Count state transitions across all journeys. Each step must carry its journey's `converted` flag."""
    return (
        pair_consecutive_steps(steps, [*journey_keys, "converted"], ["ts", state_col])
        .groupBy(
            col("this")[state_col].alias("state"),
            col("next")[state_col].alias("next"),
            (isnull("next") & col("converted")).alias("converted"),
        )
        .agg(count("*").alias("moves"))
    )


def _journey_steps(events: DataFrame) -> DataFrame:
    """Return each client's distinct marketing touches up to its first purchase, or one direct touch if it has none."""
    ts, purchase_ts = col("ts"), col("bought_at")
    touches = materialize(
        events.groupBy(
            CLIENT_COLUMN, "channel", when(is_marketing(), ts).alias("ts")
        ).agg(F.min(when(is_event(PURCHASE), ts)).alias("bought_at")),
        "journeys",
    )
    clients = touches.groupBy(CLIENT_COLUMN).agg(
        F.min(ts).alias("ts"), F.min(purchase_ts).alias("bought_at")
    )
    is_journey_touch = ts.isNotNull() & (purchase_ts.isNull() | (ts <= purchase_ts))
    buyers = clients.filter(purchase_ts.isNotNull()).drop("ts")
    marketing_steps = join_lookup(
        touches.drop("bought_at"), buyers, [CLIENT_COLUMN], "left"
    ).filter(is_journey_touch)
    direct_steps = clients.filter(~is_journey_touch).withColumn("channel", lit(DIRECT))
    return marketing_steps.unionByName(direct_steps).withColumns(
        {
            "converted": purchase_ts.isNotNull(),
            "slice": time_bucket(ts, TIME_BUCKET_WIDTH),
        }
    )


def markov_attribution(events: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """Credit each channel by its removal effect: the share of conversions that pass through it.

    The probability of reaching a channel is its visits per journey divided by its visits per journey that reaches
    it. The chain is therefore solved once for all channels, rather than once per removed channel.
    """
    steps = _journey_steps(events)
    chain = MarkovChain(_count_transitions(steps, [CLIENT_COLUMN], "channel"))
    touched_conversions = col("departures") / col("repeats") * col("probability")
    solved = chain.states.join(chain.solve(group_size), "state")
    effects = materialize(
        solved.withColumns({"channel": col("state"), "passing": touched_conversions}),
        "removal-effects",
    )
    total_conversions, total_touched = (
        lit(value or 0)
        for value in effects.agg(F.sum("successes"), F.sum("passing")).first()
    )
    share = try_divide("passing", total_touched)
    return (
        steps.groupBy("channel")
        .agg(count_distinct(CLIENT_COLUMN).alias("journeys"))
        .join(effects, "channel")
        .select(
            "channel",
            "journeys",
            try_divide("passing", total_conversions).alias("removal_effect"),
            (share * total_conversions).alias("conversions"),
        )
        .fillna(0.0)
    )


def page_purchase_probability(events: DataFrame) -> DataFrame:
    """Estimate the probability that a visitor on each page goes on to purchase, given the observed page transitions.

    Page views after a session's first purchase are excluded.
    """
    views = session_page_views(events).withColumn(
        "converted", isnotnull("first_purchase")
    )
    views = views.filter(~col("converted") | (col("ts") <= col("first_purchase")))
    chain = MarkovChain(
        _count_transitions(views, [CLIENT_COLUMN, "session_id"], "page")
    )
    solved = chain.states.select("state", "visits").join(
        chain.conversion_probability(), "state"
    )
    return solved.toDF("page", "views", "purchase_probability")
