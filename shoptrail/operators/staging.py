"""Staging layer: enrich each event with its client, date, channel, device and revenue.

Staging neither shuffles nor drops rows, so it supports both batch and streaming DataFrames.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, to_date, when

from shoptrail.functions.agents import device
from shoptrail.functions.channels import SOURCE_PARAMETER, clean_channel, staged_channel
from shoptrail.functions.events import (
    CLIENT_COLUMN,
    PURCHASE,
    is_event,
    is_traceable,
    unified_client,
)
from shoptrail.functions.payload import (
    may_contain_key,
    payload_field,
    payload_identifier,
    payload_revenue,
    with_parsed_payload,
)
from shoptrail.schemas import MONEY, STAGED_EVENTS_SCHEMA

ChannelRule = Callable[[Column, Column, Column], Column]


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` so they are evaluated once, however many filters reference them.

    Spark pushes a filter below a projection by inlining the projected expression, which here would parse
    the payload several times. Filters on the output of a generator are not pushed down.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))


def with_channels(events: DataFrame, **rules: ChannelRule) -> DataFrame:
    """Add one channel column per rule. Each rule receives the payload's source, the page URL and the referrer."""
    events_with_source = with_parsed_payload(
        events, only=may_contain_key(SOURCE_PARAMETER)
    )
    events_with_source = events_with_source.withColumn(
        "payload", payload_field(SOURCE_PARAMETER)
    )
    rule_inputs = col("payload"), col("page_url"), col("referrer")
    return events_with_source.withColumns(
        {name: rule(*rule_inputs) for name, rule in rules.items()}
    ).drop("payload")


def label_events(
    events: DataFrame, channel_rule: ChannelRule = staged_channel
) -> DataFrame:
    """Add client, date, channel, device and revenue columns to raw events.

    Revenue is parsed from the payload for purchases (null if unparseable) and is 0 for all other events.
    """
    is_purchase = is_event(PURCHASE)
    derived_columns = {
        CLIENT_COLUMN: unified_client(),
        "event_date": to_date("ts"),
        "device": device(),
        "revenue": when(is_purchase, payload_revenue()).otherwise(lit(0).cast(MONEY)),
    }
    events_with_channel = with_channels(events, channel=channel_rule)
    return (
        with_parsed_payload(events_with_channel, only=is_purchase)
        .withColumns(derived_columns)
        .drop("payload")
    )


def stage_events(events: DataFrame) -> DataFrame:
    """Transform raw events into staging table rows."""
    return label_events(events).select(*STAGED_EVENTS_SCHEMA.names)


def prepare_report_events(events: DataFrame) -> DataFrame:
    """Label events for reporting using cleaned channels, keeping only those with a client and a timestamp."""
    return label_events(events, clean_channel).filter(is_traceable())


def get_purchase_events(staged_events: DataFrame) -> DataFrame:
    """Filter staged events to purchases and extract `transaction_id` from the payload."""
    purchases = with_parsed_payload(staged_events.filter(is_event(PURCHASE)))
    # Re-extract revenue from the same parsed payload so Spark can prune the earlier parse in `label_events`.
    payload_columns = {
        "transaction_id": payload_identifier("transaction_id"),
        "revenue": payload_revenue(),
    }
    return purchases.withColumns(payload_columns).drop("payload")
