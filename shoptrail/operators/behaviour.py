"""Visitor behaviour reports: engagement, funnels, pages, carts and retention.

Unless noted, the input comes from `staging.prepare_report_events`: labelled events with a client and a timestamp.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from shoptrail.functions.agents import is_bot
from shoptrail.functions.events import (
    ADD_TO_CART,
    CHECKOUT_START,
    CLIENT_COLUMN,
    EMAIL_SIGNUP,
    PAGE_VIEW,
    PURCHASE,
    is_event,
    viewed_page,
)
from shoptrail.functions.measures import (
    Measure,
    max_measure,
    money_sum,
    row_count,
    min_measure,
)
from shoptrail.functions.times import HOUR, SECOND, WEEK, elapsed, time_bucket
from shoptrail.operators.journeys import unique_orders
from shoptrail.operators.keys import join_lookup, rank_descending
from shoptrail.operators.sessions import (
    SESSION_GAP,
    activity_measures,
    entry_exit_measures,
    assign_session_ids,
    build_partial_sessions,
    sessionize,
)
from shoptrail.operators.timeline import pair_consecutive_steps
from shoptrail.sources.scratch import materialize


def _first_event_time(event_name: str) -> Measure:
    return min_measure(when(is_event(event_name), col("ts")))


def _count_converting_sessions():
    return count_if(col("purchases") > 0).alias("converting_sessions")


def channel_device_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate session table rows into sessions, clients, purchases and revenue by first channel and device."""
    return (
        sessions.groupBy("first_channel", "device")
        .agg(
            count("*").alias("sessions"),
            count_distinct(CLIENT_COLUMN).alias("clients"),
            _count_converting_sessions(),
            F.sum("purchases").alias("purchases"),
            money_sum("session_revenue").alias("revenue"),
        )
        .withColumn("conversion_rate", col("converting_sessions") / col("sessions"))
    )


def daily_engagement(events: DataFrame) -> DataFrame:
    """Aggregate session metrics by start date, reporting sessions with a bot user agent separately."""
    measures = {
        **activity_measures(),
        "events": row_count(),
        "is_bot": max_measure(is_bot()),
    }
    return (
        sessionize(events, measures)
        .groupBy(to_date("session_start").alias("session_date"), "is_bot")
        .agg(
            count("*").alias("sessions"),
            count_distinct(CLIENT_COLUMN).alias("clients"),
            count_if(col("session_id") == 1).alias("first_sessions"),
            count_if(col("events") == 1).alias("bounces"),
            _count_converting_sessions(),
            avg("page_views").alias("mean_page_views"),
            avg(elapsed("session_start", "session_end", SECOND)).alias("mean_seconds"),
            money_sum("session_revenue").alias("revenue"),
        )
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach view, cart, checkout and purchase in order, by entry channel and device.

    Steps are matched from both ends: a session completes the funnel if its first add-to-cart after
    the first view is no later than its last checkout before the last purchase.
    """
    ts = col("ts")
    measures = {
        "entry": entry_exit_measures()["entry"],
        "first_view": _first_event_time(PAGE_VIEW),
        "last_purchase": max_measure(when(is_event(PURCHASE), ts)),
    }
    session_window = Window.partitionBy(CLIENT_COLUMN, "session_id")
    partial_sessions = assign_session_ids(
        build_partial_sessions(events, measures)
    ).withColumns(
        {
            name: measure.aggregate(name).over(session_window)
            for name, measure in measures.items()
        }
    )
    mid_funnel_events = events.filter(
        col("event_name").isin(ADD_TO_CART, CHECKOUT_START)
    )
    mid_funnel_events = mid_funnel_events.select(
        CLIENT_COLUMN, "event_name", ts
    ).distinct()
    sessions = (
        partial_sessions.join(
            mid_funnel_events.withColumn("slice", time_bucket(ts, SESSION_GAP)),
            [CLIENT_COLUMN, "slice"],
            "left",
        )
        .groupBy(
            CLIENT_COLUMN,
            "session_id",
            "entry.channel",
            "entry.device",
            "first_view",
            "last_purchase",
        )
        .agg(
            F.min(when(is_event(ADD_TO_CART) & (ts >= col("first_view")), ts)).alias(
                "cart"
            ),
            F.max(when(is_event(CHECKOUT_START), ts)).alias("last_start"),
            F.max(
                when(is_event(CHECKOUT_START) & (ts <= col("last_purchase")), ts)
            ).alias("paid_start"),
        )
    )
    completed_count = count_if(col("cart") <= col("paid_start"))
    return sessions.groupBy(col("channel").alias("first_channel"), "device").agg(
        count("*").alias("sessions"),
        count("first_view").alias("viewed"),
        count("cart").alias("carted"),
        count_if(col("cart") <= col("last_start")).alias("started"),
        completed_count.alias("purchased"),
        (count("last_purchase") - completed_count).alias("off_funnel"),
    )


def landing_page_performance(events: DataFrame) -> DataFrame:
    """Aggregate sessions, single-page sessions, conversions and revenue by first page viewed (null if none)."""
    page = col("page")
    measures = {
        **activity_measures(),
        "landing": min_measure(when(page.isNotNull(), struct("ts", page))),
        "lowest_page": min_measure(page),
        "highest_page": max_measure(page),
    }
    return (
        sessionize(events.withColumn("page", viewed_page()), measures)
        .groupBy(col("landing.page").alias("landing_page"))
        .agg(
            count("*").alias("sessions"),
            count_if(col("lowest_page") == col("highest_page")).alias(
                "single_page_sessions"
            ),
            _count_converting_sessions(),
            money_sum("session_revenue").alias("revenue"),
        )
    )


def session_page_views(events: DataFrame) -> DataFrame:
    """Return distinct page views with their time bucket (`slice`), session id and the session's `first_purchase` time."""
    partial_sessions = assign_session_ids(
        build_partial_sessions(events, {"first_purchase": _first_event_time(PURCHASE)})
    )
    first_purchase = F.min("first_purchase").over(
        Window.partitionBy(CLIENT_COLUMN, "session_id")
    )
    return (
        events.filter(is_event(PAGE_VIEW) & isnotnull("page_url"))
        .select(CLIENT_COLUMN, "ts", viewed_page().alias("page"))
        .distinct()
        .withColumn("slice", time_bucket("ts", SESSION_GAP))
        .join(
            partial_sessions.select(
                CLIENT_COLUMN,
                "slice",
                "session_id",
                first_purchase.alias("first_purchase"),
            ),
            [CLIENT_COLUMN, "slice"],
        )
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page transitions within sessions, with their share per source page. A null `to_page` is an exit."""
    transitions = (
        pair_consecutive_steps(
            session_page_views(events), [CLIENT_COLUMN, "session_id"], ["ts", "page"]
        )
        .groupBy(col("this.page").alias("from_page"), col("next.page").alias("to_page"))
        .agg(count("*").alias("moves"))
    )
    views_per_page = transitions.groupBy("from_page").agg(F.sum("moves").alias("views"))
    share = col("moves") / col("views")
    return (
        join_lookup(transitions, views_per_page, ["from_page"])
        .withColumn("share", share)
        .drop("views")
    )


def abandoned_carts(events: DataFrame, recovery_window: timedelta = WEEK) -> DataFrame:
    """Return sessions with a cart but no purchase, and the client's next purchase time if within `recovery_window`."""
    measures = {
        **activity_measures(),
        "signed_up": max_measure(is_event(EMAIL_SIGNUP)),
        "first_purchase": _first_event_time(PURCHASE),
    }
    preceding_window = Window.partitionBy(CLIENT_COLUMN).orderBy("session_id")
    following_window = Window.partitionBy(CLIENT_COLUMN).orderBy(desc("session_id"))
    next_purchase = col("next_purchase")
    return (
        sessionize(events, measures)
        .withColumn("has_email", F.max("signed_up").over(preceding_window))
        .withColumn("next_purchase", F.min("first_purchase").over(following_window))
        .filter((col("add_to_carts") > 0) & (col("purchases") == 0))
        .select(
            CLIENT_COLUMN,
            "session_id",
            "session_end",
            "add_to_carts",
            (col("checkouts_started") > 0).alias("reached_checkout"),
            "has_email",
            when(
                next_purchase <= col("session_end") + recovery_window, next_purchase
            ).alias("recovered_at"),
        )
    )


def email_popup_conversion(
    events: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Aggregate buyers, orders, revenue and time to first order within `conversion_window`, by first signup date."""
    signups = (
        events.filter(is_event(EMAIL_SIGNUP))
        .groupBy(CLIENT_COLUMN)
        .agg(F.min("ts").alias("signed_up"))
    )
    buyers = (
        join_lookup(unique_orders(events), signups, [CLIENT_COLUMN])
        .filter(
            col("order_ts").between(
                col("signed_up"), col("signed_up") + conversion_window
            )
        )
        .groupBy(CLIENT_COLUMN)
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.min("order_ts").alias("first"),
        )
    )
    return (
        signups.join(buyers, CLIENT_COLUMN, "left")
        .groupBy(to_date("signed_up").alias("signup_date"))
        .agg(
            count("*").alias("signups"),
            count("orders").alias("buyers"),
            coalesce(F.sum("orders"), lit(0)).alias("orders"),
            money_sum("revenue").alias("revenue"),
            avg(elapsed("signed_up", "first", HOUR)).alias("mean_hours"),
        )
    )


def client_profiles(events: DataFrame) -> DataFrame:
    """Return one row per client with its acquisition channel, activity, order totals and revenue rank among buyers."""
    client_activity = (
        sessionize(events, {**activity_measures(), **entry_exit_measures()})
        .groupBy(CLIENT_COLUMN)
        .agg(
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
            min_by("entry.channel", "session_id").alias("acquisition_channel"),
            count("*").alias("sessions"),
            F.sum("page_views").alias("page_views"),
            F.sum("add_to_carts").alias("add_to_carts"),
        )
    )
    buyers = (
        unique_orders(events)
        .groupBy(CLIENT_COLUMN)
        .agg(
            count("*").alias("orders"),
            money_sum("revenue").alias("revenue"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )
    ranked_buyers = rank_descending(
        materialize(buyers, "buyers"), "revenue", "revenue_rank"
    )
    return client_activity.join(ranked_buyers, CLIENT_COLUMN, "left").fillna(
        0, ["orders", "revenue"]
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return active clients, buyers and retention rate by first-seen cohort date and day offset."""
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_date"))
    return (
        events.groupBy(CLIENT_COLUMN, "event_date")
        .agg(F.max(is_event(PURCHASE)).alias("bought"))
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy(CLIENT_COLUMN))
        )
        .groupBy(
            "cohort_date", datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(count("*").alias("active_clients"), count_if("bought").alias("buyers"))
        .select(
            "cohort_date",
            "day_offset",
            cohort_size.alias("cohort_size"),
            "active_clients",
            "buyers",
        )
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )
