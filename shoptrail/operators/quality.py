"""Data quality drill-downs by row, client and day, plus deduplication, for following up on validation results."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    map_entries,
    schema_of_variant,
    substring_index,
    to_date,
    try_divide,
    when,
)

from shoptrail.functions.agents import is_bot, is_monitored_bot
from shoptrail.functions.events import (
    CLIENT_COLUMN,
    PURCHASE,
    is_event,
    is_late,
    is_traceable,
    unified_client,
)
from shoptrail.functions.measures import money_sum
from shoptrail.functions.payload import (
    canonical_payload,
    has_invalid_payload,
    payload_as,
    with_parsed_payload,
)
from shoptrail.functions.times import SECOND, elapsed, time_bucket
from shoptrail.operators.keys import (
    first_per_key,
    join_lookup,
    split_duplicate_candidates,
)
from shoptrail.operators.staging import (
    add_pushdown_barrier,
    label_events,
    get_purchase_events,
)
from shoptrail.operators.timeline import TIME_BUCKET_WIDTH, pair_consecutive_steps
from shoptrail.operators.validation import (
    EVENT_DEDUP_KEY,
    ValidationRules,
    summarize_client_activity,
)
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from shoptrail.sources.scratch import materialize


def with_rule_violations(
    events: DataFrame,
    now: datetime,
    rules: ValidationRules = ValidationRules(),
    row_filter: Column | None = None,
) -> DataFrame:
    """Add `reasons`, a comma-separated list of the row-level rules each event violates ('' if none).

    Rows that do not match `row_filter` are not validated and get null.
    """
    violations = {
        "null_key": isnull("pkey"),
        "null_timestamp": isnull("ts"),
        "null_event_name": isnull("event_name"),
        "null_client": isnull(unified_client()),
        "timestamp_range": rules.has_implausible_time(now),
        "invalid_json": has_invalid_payload(),
        "unknown_event_name": rules.has_unknown_name(),
        "invalid_revenue": rules.has_invalid_revenue(),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )
    reasons = reasons if row_filter is None else when(row_filter, reasons)
    return add_pushdown_barrier(
        with_parsed_payload(events, row_filter)
        .withColumn("reasons", reasons)
        .drop("payload"),
        "reasons",
    )


def _get_first_arrivals(events: DataFrame) -> DataFrame:
    order_columns = (
        "loaded_at",
        "pkey",
        "event_data",
        "page_url",
        "referrer",
        "user_agent",
    )
    normalized_events = with_parsed_payload(events).withColumn(
        "content", canonical_payload()
    )
    return first_per_key(
        normalized_events, [*EVENT_DEDUP_KEY, "content"], order_columns
    ).select(*RECEIVED_EVENTS_SCHEMA.names, "copies")


def deduplicate(events: DataFrame) -> DataFrame:
    """Keep the first arrival of each event, regardless of `pkey`, and add its occurrence count as `copies`."""
    unique_events, candidates = split_duplicate_candidates(
        events.select(*RECEIVED_EVENTS_SCHEMA.names), EVENT_DEDUP_KEY
    )
    return _get_first_arrivals(candidates).unionByName(
        unique_events.withColumn("copies", lit(1))
    )


def split_duplicates(
    events: DataFrame, mark: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split events into the rows `deduplicate` keeps and the rows it drops. Requires `pkey` to be unique.

    `mark` is passed through to `split_duplicate_candidates`.
    """
    unique_events, candidates = split_duplicate_candidates(
        events, EVENT_DEDUP_KEY, mark=mark
    )
    candidates = materialize(
        candidates.select(*RECEIVED_EVENTS_SCHEMA.names), "contested-events"
    )
    first_arrivals = materialize(
        _get_first_arrivals(candidates).drop("copies"), "first-arrivals"
    )
    return unique_events.select(*RECEIVED_EVENTS_SCHEMA.names).unionByName(
        first_arrivals
    ), candidates.join(first_arrivals, "pkey", "left_anti")


def compute_quality_counts_by_load_day(
    events: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Compute the validator's row-level counts for each load date."""
    has_old_id = isnotnull("client_id")
    has_new_id = isnotnull("clientid")
    count_conditions = {
        "events": lit(True),
        "null_keys": isnull("pkey"),
        "null_timestamps": isnull("ts"),
        "null_event_names": isnull("event_name"),
        "null_referrers": isnull("referrer"),
        "old_id_only": has_old_id & ~has_new_id,
        "new_id_only": has_new_id & ~has_old_id,
        "null_clients": ~has_old_id & ~has_new_id,
        "invalid_payloads": has_invalid_payload(),
        "unknown_names": rules.has_unknown_name(),
        "invalid_revenues": rules.has_invalid_revenue(),
        "bot_events": rules.is_bot(),
    }
    return (
        with_parsed_payload(events)
        .groupBy(to_date("loaded_at").alias("load_date"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def profile_payload_keys(events: DataFrame) -> DataFrame:
    """Compute frequency and first and last load time per event name, top-level payload key and JSON type."""
    variant_type = substring_index(schema_of_variant(col("value")), "<", 1)
    json_type = (
        when(
            variant_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"),
            lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )
    # Append a null-key sentinel entry to each JSON object so the same aggregation also counts the objects.
    entries = map_entries(payload_as("map<string,variant>"))
    sentinel_entry = lit(None).cast("struct<key:string,value:variant>")
    key_counts = materialize(
        with_parsed_payload(events)
        .select(
            "event_name", "loaded_at", inline(concat(entries, array(sentinel_entry)))
        )
        .groupBy(
            "event_name", col("key").alias("payload_key"), json_type.alias("json_type")
        )
        .agg(
            count("*").alias("events"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        ),
        "payload-keys",
    )
    object_counts = key_counts.filter(isnull("payload_key")).select(
        "event_name", col("events").alias("objects")
    )
    share = col("events") / col("objects")
    return join_lookup(
        key_counts.dropna(subset="payload_key"), object_counts, ["event_name"]
    ).select(
        "event_name",
        "payload_key",
        "json_type",
        "events",
        share.alias("share"),
        "first_loaded",
        "last_loaded",
    )


def compute_daily_revenue_by_device(
    staged_events: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Compute daily revenue per device and compare it with the device's previous day with purchases."""
    revenue = col("revenue")
    previous_revenue = col("previous_revenue")
    device_window = Window.partitionBy("device").orderBy("purchase_date")
    return (
        staged_events.filter(is_event(PURCHASE) & isnotnull("ts"))
        .groupBy("device", col("event_date").alias("purchase_date"))
        .agg(count("*").alias("purchases"), F.sum(revenue).alias("revenue"))
        .select(
            "*",
            lag("purchase_date").over(device_window).alias("previous_date"),
            lag(revenue).over(device_window).alias("previous_revenue"),
        )
        .select(
            "*",
            try_divide(revenue.cast("double"), previous_revenue.cast("double")).alias(
                "ratio"
            ),
            coalesce(revenue <= 0, lit(False)).alias("is_zero"),
            rules.is_revenue_drop(revenue, previous_revenue).alias("is_drop"),
        )
    )


def find_suspect_clients(
    events: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Find clients with too many events, multiple user agents, a large time gap, or purchases but no add-to-cart."""
    identified_events = events.filter(unified_client().isNotNull())
    user_agent_counts = identified_events.groupBy(
        unified_client().alias(CLIENT_COLUMN)
    ).agg(count_distinct("user_agent").alias("agents"))
    is_excessive = col("events") > rules.max_events_per_client
    is_orphan = (col("purchases") > 0) & (col("add_to_carts") == 0)
    return (
        summarize_client_activity(identified_events, rules.large_gap)
        .join(user_agent_counts, CLIENT_COLUMN)
        .filter(
            is_excessive | is_orphan | (col("agents") > 1) | (col("large_gaps") > 0)
        )
        .select(
            CLIENT_COLUMN, "events", "agents", "large_gaps", "purchases", "add_to_carts"
        )
        .withColumns({"is_excessive": is_excessive, "is_orphan": is_orphan})
    )


def out_of_order_arrivals(events: DataFrame) -> DataFrame:
    """Find events loaded immediately after an event from the same client with a later timestamp.

    Events with the same load time are treated as in order, so each batch is reduced to its min and max timestamp.
    """
    load_batches = (
        events.withColumn(CLIENT_COLUMN, unified_client())
        .filter(is_traceable())
        .groupBy(CLIENT_COLUMN, "loaded_at")
        .agg(F.min("ts").alias("ts"), F.max("ts").alias("last_ts"))
        .withColumn("slice", time_bucket("loaded_at", TIME_BUCKET_WIDTH))
    )
    return (
        pair_consecutive_steps(
            load_batches, [CLIENT_COLUMN], ["loaded_at", "ts", "last_ts"]
        )
        .filter(col("next.ts") < col("this.last_ts"))
        .select(
            CLIENT_COLUMN,
            "next.loaded_at",
            "next.ts",
            col("this.last_ts").alias("previous_ts"),
        )
        .withColumn("seconds_behind", elapsed("ts", "previous_ts", SECOND))
    )


def compute_late_event_impact(events: DataFrame) -> DataFrame:
    """Summarize, per event date, the events, clients and revenue that arrived too late for that day's run."""
    is_late_event = is_late()
    is_late_purchase = is_late_event & is_event(PURCHASE)
    return (
        label_events(events.dropna(subset="ts"))
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(is_late_event).alias("late_events"),
            count_distinct(when(is_late_event, col(CLIENT_COLUMN))).alias(
                "late_clients"
            ),
            count_if(is_late_purchase).alias("late_purchases"),
            money_sum(when(is_late_purchase, col("revenue"))).alias("late_revenue"),
            F.max("loaded_at").alias("last_arrival"),
        )
    )


def build_bot_agent_report(events: DataFrame) -> DataFrame:
    """Report traffic and revenue per bot user agent, and whether the health log counts it as a bot."""
    total_event_count = events.agg(count("*")).scalar()
    return (
        label_events(events.filter(is_bot()))
        .groupBy("user_agent")
        .agg(
            count("*").alias("events"),
            count_distinct(CLIENT_COLUMN).alias("clients"),
            count_if(is_event(PURCHASE)).alias("purchases"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "seen_by_monitor": is_monitored_bot(),
                "event_share": col("events") / total_event_count,
            }
        )
        .select(
            "user_agent",
            "seen_by_monitor",
            "events",
            "event_share",
            "clients",
            "purchases",
            "revenue",
        )
    )


def find_duplicate_transactions(staged_events: DataFrame) -> DataFrame:
    """Find transaction IDs that occur more than once and summarize how the duplicates differ."""
    return (
        add_pushdown_barrier(get_purchase_events(staged_events), "transaction_id")
        .filter(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("purchases"),
            count_distinct(CLIENT_COLUMN).alias("clients"),
            count_distinct("revenue").alias("amounts"),
            count_distinct("event_date").alias("days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
            F.sum("revenue").alias("total_revenue"),
        )
        .filter(col("purchases") > 1)
    )
