"""Data quality audits behind the health log: revenue reconciliation, attribution drift and run timing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.events import PURCHASE, is_event
from shoptrail.functions.measures import money_sum
from shoptrail.functions.payload import payload_as, with_parsed_payload
from shoptrail.functions.times import DAY, HOUR
from shoptrail.operators.attribution import (
    CREDIT_COLUMNS,
    build_attribution,
    latest_per_transaction,
)
from shoptrail.schemas import MONEY


def _basket_value() -> Column:
    """Sum quantity times price over the payload's items. Null if there are no items or any item is malformed."""
    items = payload_as(
        "array<struct<quantity:decimal(9,0),price:decimal(18,4)>>", ".items"
    )
    total = aggregate(
        items,
        lit(0).cast(MONEY),
        lambda acc, item: (acc + item["quantity"] * item["price"]).try_cast(MONEY),
    )
    return when(size(items) > 0, total)


def reconcile_basket_revenue(
    staged_events: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile stated revenue with basket value per day, counting purchases that differ by more than `tolerance`.

    Missing revenue counts as zero. `unreported_revenue` is the basket value of purchases without positive revenue.
    """
    revenue = col("revenue")
    basket_value = col("basket")
    stated_revenue = coalesce(revenue, lit(0))
    return (
        with_parsed_payload(staged_events.filter(is_event(PURCHASE) & isnotnull("ts")))
        .withColumn("basket", _basket_value())
        .groupBy(col("event_date").alias("purchase_date"))
        .agg(
            count("*").alias("purchases"),
            count(basket_value).alias("itemized"),
            count_if(F.abs(stated_revenue - basket_value) > tolerance).alias(
                "mismatched"
            ),
            money_sum(when(basket_value.isNotNull(), revenue)).alias("stated_revenue"),
            money_sum(basket_value).alias("basket_revenue"),
            money_sum(when(stated_revenue <= 0, basket_value)).alias(
                "unreported_revenue"
            ),
        )
    )


def attribution_drift(
    stored: DataFrame, staged_events: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the transactions on `days` for which the stored attribution table and the events disagree.

    `problem` is "missing" if the transaction is only in the events, "unsupported" if it is only in the table,
    and "outdated" if the stored revenue or a channel differs from what upserting those days would produce.
    """
    stored_credit = col("stored")
    expected_credit = col("due")
    stored_versions = (
        stored.filter(isnotnull("transaction_id"))
        .groupBy("transaction_id", struct(*CREDIT_COLUMNS).alias("stored"))
        .agg(F.max(col("purchase_date").isin(*days)).alias("in_range"))
    )
    expected = latest_per_transaction(build_attribution(staged_events, days)).select(
        "transaction_id", struct(*CREDIT_COLUMNS).alias("due")
    )
    joined = stored_versions.join(expected, "transaction_id", "left").filter(
        expected_credit.isNotNull() | col("in_range")
    )
    missing = expected.join(
        stored_versions.select("transaction_id").distinct(),
        "transaction_id",
        "left_anti",
    )
    problem = (
        when(stored_credit.isNull(), "missing")
        .when(expected_credit.isNull(), "unsupported")
        .otherwise("outdated")
    )
    return (
        joined.filter(~stored_credit.eqNullSafe(expected_credit))
        .unionByName(missing, allowMissingColumns=True)
        .select(
            "transaction_id",
            problem.alias("problem"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for side in ("stored", "due")
                for name in CREDIT_COLUMNS
            ),
        )
    )


def run_time_sensitivity(
    labelled_events: DataFrame, wait_hours: Sequence[int] = (0, 1, 6, 24, 72)
) -> DataFrame:
    """Measure the late-arriving data a daily run would miss if it started `wait_hours` after the end of its day."""
    day_end = col("event_date").cast("timestamp") + DAY
    totals = []
    for hours in wait_hours:
        is_late = col("loaded_at") > day_end + hours * HOUR
        totals.append(
            struct(
                lit(hours).alias("wait_hours"),
                count_if(is_late).alias("missed_events"),
                try_divide(count_if(is_late), count("ts")).alias("missed_share"),
                count_if(is_late & is_event(PURCHASE)).alias("missed_purchases"),
                money_sum(when(is_late, col("revenue"))).alias("missed_revenue"),
            )
        )
    return labelled_events.agg(array(*totals).alias("totals")).select(inline("totals"))
