"""ML queries: purchase propensity, bot detection, segmentation, forecasting, attribution and anomaly detection."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.channels import clean_channel
from shoptrail.functions.times import start_of_day
from shoptrail.models import attribution, propensity, segments
from shoptrail.models.anomalies import detect_feed_incidents
from shoptrail.models.bots import score_bot_behaviour
from shoptrail.models.forecast import forecast_hourly_volume
from shoptrail.operators.staging import label_events
from shoptrail.queries import LAST_DAY, NOW, RUN_DATE
from shoptrail.queries.inputs import traced_events
from shoptrail.sources.datasets import raw_events

# The latest cutoff for which predictions can be evaluated against actual outcomes.
CUTOFF = start_of_day(RUN_DATE) - propensity.PREDICTION_HORIZON


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the 3-day purchase probability of each client active in the week before the cutoff."""
    return propensity.purchase_propensity(traced_events(spark, data_dir), cutoff)


def bot_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client by its behavioural similarity to self-identified bots."""
    return score_bot_behaviour(raw_events(spark, data_dir))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by their sessions, views, carts and purchases."""
    return segments.client_segments(traced_events(spark, data_dir))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Forecast a day's event volume per hour and device from the preceding days, alongside the actuals."""
    return forecast_hourly_volume(label_events(raw_events(spark, data_dir)), day)


def learned_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's lift in purchase probability and allocate order revenue accordingly."""
    return attribution.learned_attribution(traced_events(spark, data_dir))


def learned_feed_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """List incidents in which a channel or device deviated from its baseline volume, revenue, nulls or bot traffic."""
    return detect_feed_incidents(
        label_events(raw_events(spark, data_dir), clean_channel), now
    )
