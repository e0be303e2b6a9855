"""First- and last-click attribution by event time. Ties are broken by channel name, ascending."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from shoptrail.functions.channels import DIRECT, is_marketing
from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.functions.measures import (
    Measure,
    max_measure,
    money_sum,
    min_measure,
    sum_measure,
)
from shoptrail.functions.times import DAY, HOUR, MICROSECOND, elapsed, to_micros
from shoptrail.operators.attribution import LOOKBACK
from shoptrail.operators.journeys import Journeys, touches_in_lookback, unique_orders
from shoptrail.operators.keys import join_lookup
from shoptrail.operators.timeline import with_lookback_measures
from shoptrail.schemas import MONEY_SUM
from shoptrail.sources.scratch import materialize

LOOKBACK_DAYS = (1, 3, 7, 14, 30)


def _earliest_touch() -> Measure:
    return min_measure(struct("ts", "channel"))


def _latest_touch(condition: Column) -> Measure:
    return min_measure(
        when(condition, struct((-unix_micros("ts")).alias("age"), "channel"))
    )


def attribute_by_time(journeys: Journeys) -> DataFrame:
    """Attribute each order to its first touch, last touch before the purchase, and last non-direct touch."""
    order_ts = col("order_ts")
    just_before = col("just_before")
    measures = {
        "first": _earliest_touch(),
        "last": _latest_touch(lit(True)),
        "last_marketing": _latest_touch(is_marketing()),
    }
    # A second lookback window ends one microsecond before the order to exclude touches with the same timestamp.
    order_windows = journeys.orders.withColumn(
        "just_before", explode(lit([False, True]))
    )
    anchor = when(just_before, order_ts - MICROSECOND).otherwise(order_ts)
    in_lookback = -col("last.age") >= unix_micros(order_ts) - to_micros(
        journeys.lookback
    )
    first_touch = F.min(when(~just_before, col("first")))
    last_channel = F.min(when(just_before & in_lookback, col("last.channel")))
    last_marketing_channel = F.min(when(~just_before, col("last_marketing.channel")))
    return (
        with_lookback_measures(
            journeys.touches,
            order_windows,
            [CLIENT_COLUMN],
            anchor,
            journeys.lookback,
            measures,
        )
        .groupBy("transaction_id", "purchase_date", "revenue")
        .agg(
            first_touch["channel"].alias("first_click_channel"),
            coalesce(last_channel, first_touch["channel"]).alias("last_click_channel"),
            coalesce(last_marketing_channel, lit(DIRECT)).alias(
                "last_non_direct_channel"
            ),
            elapsed(first_touch["ts"], F.min(order_ts), HOUR).alias("hours_to_order"),
        )
    )


def lookback_sensitivity(
    journeys: Journeys, lookback_days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate orders and revenue by first-click channel for each lookback, up to `journeys.lookback`."""
    if max(lookback_days) * DAY > journeys.lookback:
        raise ValueError(
            f"the journeys reach back {journeys.lookback}, not {max(lookback_days)} days"
        )
    order_windows = journeys.orders.withColumn(
        "lookback_days", explode(lit(list(lookback_days)))
    )
    # The first touch is never later than the order, so every window can extend forward to the full lookback length.
    window_end = col("order_ts") - make_dt_interval("lookback_days") + journeys.lookback
    return (
        with_lookback_measures(
            journeys.touches,
            order_windows,
            [CLIENT_COLUMN],
            window_end,
            journeys.lookback,
            {"first": _earliest_touch()},
        )
        .groupBy("lookback_days", col("first.channel").alias("channel"))
        .agg(count("*").alias("orders"), money_sum("revenue").alias("revenue"))
    )


def stitched_attribution(
    events: DataFrame, persons: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each order's first touch across all of the buyer's ids, and for the ordering client id alone.

    `persons` maps clients to a `person_id`. An unmapped client is treated as its own person.
    """
    timeline_keys = ["owner", "is_person"]
    persons = materialize(persons.select(CLIENT_COLUMN, "person_id"), "persons")

    def explode_timelines(df: DataFrame) -> DataFrame:
        """Emit each row for its client's timeline and, if the client is linked to others, for its person's too."""
        client_key = struct(
            col(CLIENT_COLUMN).alias("owner"), lit(False).alias("is_person")
        )
        person_key = struct(
            col("person_id").alias("owner"), lit(True).alias("is_person")
        )
        timelines = when(isnull("person_id"), array(client_key)).otherwise(
            array(client_key, person_key)
        )
        return (
            join_lookup(df, persons, [CLIENT_COLUMN], "left")
            .select("*", inline(timelines))
            .drop(CLIENT_COLUMN, "person_id")
        )

    orders = materialize(explode_timelines(unique_orders(events)), "orders")
    touches = touches_in_lookback(
        explode_timelines(events), orders, timeline_keys, lookback
    )
    return (
        with_lookback_measures(
            touches,
            orders,
            timeline_keys,
            "order_ts",
            lookback,
            {"first": _earliest_touch()},
        )
        .groupBy("transaction_id", "revenue")
        .agg(
            max_by("owner", "is_person").alias("person_id"),
            F.min("first")["channel"].alias("person_first_channel"),
            min_by("first.channel", "is_person").alias("client_first_channel"),
            F.min("first")["ts"].alias("person_first_touch"),
        )
    )


def order_touchpoints(journeys: Journeys) -> DataFrame:
    """Return the touch count and the first and last touch times per order and channel."""
    measures = {
        "touches": sum_measure("copies"),
        "first_touch": min_measure("ts"),
        "last_touch": max_measure("ts"),
    }
    return journeys.measure_by_channel(measures).select(
        "transaction_id", "channel", *measures
    )


def first_versus_last(journeys: Journeys) -> DataFrame:
    """Compare first-click, last non-direct click and assisted orders and revenue per day and channel."""
    role_columns = {"first": "first_click_channel", "last": "last_non_direct_channel"}
    attributed = attribute_by_time(journeys).unpivot(
        ["purchase_date", "revenue"], [*role_columns.values()], "role", "channel"
    )
    totals = {}
    for role, column in role_columns.items():
        totals[f"{role}_orders"] = count_if(col("role") == column)
        totals[f"{role}_revenue"] = money_sum(
            when(col("role") == column, col("revenue"))
        )
    join_keys = ["purchase_date", "channel"]
    return (
        journeys.daily_totals_by_channel()
        .join(
            attributed.groupBy(join_keys).agg(
                *(value.alias(name) for name, value in totals.items())
            ),
            join_keys,
            "left",
        )
        .fillna(0)
        .select(
            *join_keys,
            col("orders").alias("touched_orders"),
            *totals,
            (col("orders") - col("last_orders")).alias("assisted_orders"),
            (col("revenue") - col("last_revenue"))
            .cast(MONEY_SUM)
            .alias("assisted_revenue"),
        )
    )


def conversion_paths(journeys: Journeys) -> DataFrame:
    """Aggregate orders and revenue by conversion path: the marketing channels ordered by first touch."""
    steps = sort_array(
        collect_list(when(is_marketing(), struct("first_touch", "channel")))
    )
    path = when(
        count_if(is_marketing()) > 0, array_join(steps["channel"], " > ")
    ).otherwise(DIRECT)
    return (
        journeys.measure_by_channel({"first_touch": min_measure("ts")})
        # An order's channels come from different tasks, so partial aggregation before the shuffle would not help.
        .repartition("transaction_id")
        .groupBy("transaction_id", "revenue")
        .agg(path.alias("path"))
        .groupBy("path")
        .agg(count("*").alias("orders"), money_sum("revenue").alias("revenue"))
        .withColumn(
            "order_share", col("orders") / journeys.orders.agg(count("*")).scalar()
        )
        .select("path", "orders", "order_share", "revenue")
    )
