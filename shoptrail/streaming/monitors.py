"""Streaming monitors: daily health metrics, hourly data quality alerts and event burst detection.

Each is an aggregation in update mode, so rows are published immediately and then updated in place.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from shoptrail.functions.agents import is_bot
from shoptrail.functions.events import CLIENT_COLUMN, unified_client
from shoptrail.functions.times import HOUR, MINUTE, to_micros
from shoptrail.operators.monitoring import daily_traffic
from shoptrail.operators.staging import label_events
from shoptrail.operators.validation import ValidationRules
from shoptrail.schemas import (
    COUNT,
    BOOLEAN,
    HEALTH_LOG_SCHEMA,
    DOUBLE,
    STRING,
    TIMESTAMP,
    columns,
    drop_fields,
)
from shoptrail.sources.tables import KeyedTable
from shoptrail.streaming.arrivals import (
    MAX_CLOCK_SKEW,
    StreamingJob,
    is_within_clock_skew,
)

# No output waits for the watermark, so state eviction can be deferred to the next batch that has data.
_UPDATES_ONLY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Each shuffle partition has its own state store. One row per day or hour needs few, regardless of event volume.
_SMALL_STATE_SETTINGS = _UPDATES_ONLY_SETTINGS | {"spark.sql.shuffle.partitions": "2"}


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def _publish_updates(
    aggregated_df: DataFrame, table: KeyedTable, settings: Mapping[str, str]
) -> StreamingJob:
    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        if table.has(label):
            # A retried batch is already committed, but it must still be evaluated to update the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, label)

    return StreamingJob(aggregated_df, upsert_batch, settings)


class DailyHealth:
    """Event volume, latest event time, raw revenue and bot share per day. Late events always update their day."""

    INPUT = ("ts", "event_name", "event_data", "user_agent", "loaded_at")
    HAS_WATERMARK = False
    SCHEMA = drop_fields(
        HEALTH_LOG_SCHEMA,
        "daily_revenue",
        "purchase_count",
        "data_age_hours",
        "reconciliation_diff",
    )

    def __init__(self, spark: SparkSession, path: str):
        self._days = KeyedTable(spark, path, self.SCHEMA, key=["monitor_date"])

    def follow(self, event_stream: DataFrame) -> StreamingJob:
        return _publish_updates(
            daily_traffic(label_events(event_stream)), self._days, _SMALL_STATE_SETTINGS
        )

    def read(self) -> DataFrame:
        return self._days.read()


class QualityAlerts:
    """Alerts for each hour of arrival time in which the share of nulls or bots exceeds its validation threshold.

    An alert is cleared if later events in the same hour bring the share back within the threshold.
    """

    INPUT = (
        "client_id",
        "clientid",
        "ts",
        "event_name",
        "referrer",
        "user_agent",
        "loaded_at",
    )
    HAS_WATERMARK = True
    SCHEMA = columns(
        hour_start=TIMESTAMP,
        check_name=STRING,
        events=COUNT,
        offending=COUNT,
        share=DOUBLE,
        firing=BOOLEAN,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ValidationRules = ValidationRules(),
        max_delay: timedelta = 6 * HOUR,
    ):
        self._checks = KeyedTable(
            spark, path, self.SCHEMA, key=["hour_start", "check_name"]
        )
        self._rules = rules
        self._max_delay = max_delay

    def follow(self, event_stream: DataFrame) -> StreamingJob:
        checks = {
            "null_timestamp": (isnull("ts"), 0.0),
            "null_event_name": (isnull("event_name"), 0.0),
            "null_client": (
                isnull(unified_client()),
                self._rules.max_null_client_share,
            ),
            "null_referrer": (isnull("referrer"), self._rules.max_null_referrer_share),
            "bot_traffic": (self._rules.is_bot(), self._rules.max_bot_share),
        }
        check_results = (
            struct(
                lit(name).alias("check_name"),
                count_if(is_violation).alias("offending"),
                lit(threshold).alias("limit"),
            )
            for name, (is_violation, threshold) in checks.items()
        )
        hourly_checks_df = (
            event_stream.withWatermark("loaded_at", _format_interval(self._max_delay))
            .groupBy(F.window("loaded_at", "1 hour"))
            .agg(count("*").alias("events"), array(*check_results).alias("results"))
            .select(
                col("window.start").alias("hour_start"), "events", inline("results")
            )
            .withColumn("share", col("offending") / col("events"))
            .withColumn("firing", col("share") > col("limit"))
        )
        return _publish_updates(hourly_checks_df, self._checks, _SMALL_STATE_SETTINGS)

    def read(self) -> DataFrame:
        return self._checks.read().filter("firing").drop("firing")


class ClientBursts:
    """Sliding event-time windows, with 50% overlap, in which a client sent more than `max_events` events."""

    INPUT = ("client_id", "clientid", "ts", "user_agent", "loaded_at")
    HAS_WATERMARK = True
    SCHEMA = columns(
        unified_client=STRING,
        window_start=TIMESTAMP,
        events=COUNT,
        declared_bot=BOOLEAN,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_events: int = 10,
        window: timedelta = 10 * MINUTE,
    ):
        self._bursts = KeyedTable(
            spark, path, self.SCHEMA, key=[CLIENT_COLUMN, "window_start"]
        )
        self._max_events = max_events
        self._window = window

    def follow(self, event_stream: DataFrame) -> StreamingJob:
        bursts_df = (
            label_events(event_stream)
            .filter(is_within_clock_skew())
            # Allow twice the skew: one valid event may be that far ahead of its arrival and the next that far behind.
            .withWatermark("ts", _format_interval(2 * MAX_CLOCK_SKEW))
            .groupBy(
                CLIENT_COLUMN,
                F.window(
                    "ts",
                    _format_interval(self._window),
                    _format_interval(self._window / 2),
                ),
            )
            .agg(count("*").alias("events"), F.max(is_bot()).alias("declared_bot"))
            .filter(col("events") > self._max_events)
            .withColumn("window_start", col("window.start"))
        )
        return _publish_updates(bursts_df, self._bursts, _UPDATES_ONLY_SETTINGS)

    def read(self) -> DataFrame:
        return self._bursts.read()
