"""Visitor behaviour queries: acquisition, navigation, conversion and retention."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import behaviour, markov
from shoptrail.operators.identity import stitch_identities
from shoptrail.operators.sessions import build_sessions
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries.inputs import load_staged_events, traced_events
from shoptrail.sources.datasets import raw_events


def channel_device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, purchases and revenue by channel and device."""
    return behaviour.channel_device_performance(
        build_sessions(load_staged_events(spark, data_dir))
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel stage: view, cart, checkout and purchase."""
    return behaviour.session_funnel(traced_events(spark, data_dir))


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sessions, new visitors, bounces, session length and conversion, with bots counted separately."""
    return behaviour.daily_engagement(traced_events(spark, data_dir))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, conversions and revenue by landing page."""
    return behaviour.landing_page_performance(traced_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits within sessions."""
    return behaviour.page_transitions(traced_events(spark, data_dir))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page eventually makes a purchase."""
    return markov.page_purchase_probability(traced_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions with an abandoned cart, and whether the visitor purchased within a week."""
    return behaviour.abandoned_carts(traced_events(spark, data_dir))


def email_popup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure 7-day conversion and time to purchase for visitors who submit their email."""
    return behaviour.email_popup_conversion(traced_events(spark, data_dir))


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each client: acquisition channel, activity, orders, revenue and rank."""
    return behaviour.client_profiles(traced_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning and purchasing clients per day, in cohorts by first-seen date."""
    return behaviour.cohort_retention(traced_events(spark, data_dir))


def identity_stitching(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Resolve linked client ids to persons and write the client-to-person mapping table."""
    table = Warehouse(spark, root).persons
    table.replace(stitch_identities(raw_events(spark, data_dir)))
    return table.read()
