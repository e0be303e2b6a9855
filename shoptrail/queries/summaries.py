"""Exact and approximate traffic aggregates for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.channels import clean_channel
from shoptrail.operators import summaries
from shoptrail.operators.sessions import build_sessions
from shoptrail.operators.staging import label_events
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries.inputs import traced_events
from shoptrail.sources.datasets import raw_events


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of events, clients, purchases and revenue by day, channel and device, with all subtotals."""
    return summaries.build_traffic_cube(
        label_events(raw_events(spark, data_dir), clean_channel)
    )


def approx_client_reach(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store distinct-client sketches per day and channel, and use them to estimate daily and weekly reach."""
    sketch_table = Warehouse(spark, root).client_sketches
    sketch_table.replace(
        summaries.build_daily_client_sketches(traced_events(spark, data_dir))
    )
    return summaries.estimate_daily_and_weekly_reach(sketch_table.read())


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the client overlap between each pair of major channels."""
    return summaries.estimate_channel_overlap(
        label_events(raw_events(spark, data_dir), clean_channel)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session length per day and device."""
    return summaries.estimate_session_length_quantiles(
        build_sessions(traced_events(spark, data_dir))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent clients, user agents, URLs and referrers in the feed."""
    return summaries.find_heavy_hitters(raw_events(spark, data_dir))
