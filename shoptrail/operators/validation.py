"""21 data quality checks over raw events. Validation reports findings and never modifies or blocks the data.

The checks share three aggregations, each of which reduces the events to a single row of totals.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    expr,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    to_date,
    try_divide,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from shoptrail.functions.agents import BOT_KEYWORDS, is_bot
from shoptrail.functions.events import (
    ADD_TO_CART,
    CLIENT_COLUMN,
    PURCHASE,
    STANDARD_EVENTS,
    is_event,
    unified_client,
)
from shoptrail.functions.measures import (
    count_if_measure,
    max_measure,
    merge_partial_measures,
    aggregate_measures,
    row_count,
    min_measure,
)
from shoptrail.functions.payload import (
    canonical_payload,
    has_invalid_payload,
    payload_field,
    payload_revenue,
    with_parsed_payload,
)
from shoptrail.functions.times import DAY, SECOND, to_micros, time_bucket, to_utc
from shoptrail.operators.keys import find_duplicate_candidates
from shoptrail.schemas import MONEY_SUM

STANDARD_BOT_REGEX = "|".join(BOT_KEYWORDS)

# Rows are duplicates if they match on these columns and on their canonical payload.
EVENT_DEDUP_KEY = ("client_id", "clientid", "ts", "event_name")


@dataclass(frozen=True)
class ValidationRules:
    """Thresholds and accepted values for validation. Shares are fractions from 0 to 1."""

    expected_event_names: Sequence[str] = STANDARD_EVENTS
    revenue_threshold: Decimal | float = 0
    bot_regex: str = STANDARD_BOT_REGEX
    max_null_client_share: float = 0.1
    max_revenue_drop: float = 0.5
    large_gap: timedelta = DAY
    max_events_per_client: int = 100
    max_null_referrer_share: float = 0.5
    max_bot_share: float = 0.05
    max_clock_lead: timedelta = DAY
    max_event_age: timedelta = 365 * DAY
    max_span: timedelta = 14 * DAY
    max_staleness: timedelta = DAY

    def is_bot(self) -> Column:
        if self.bot_regex == STANDARD_BOT_REGEX:
            return is_bot()
        return col("user_agent").rlike(f"(?i){self.bot_regex}")

    def has_unknown_name(self) -> Column:
        return col("event_name").isNotNull() & ~col("event_name").isin(
            *self.expected_event_names
        )

    def has_invalid_revenue(self) -> Column:
        """Flag purchases whose parsed payload has a revenue that is unparseable or at or below the threshold."""
        is_too_low = payload_revenue() <= Decimal(str(self.revenue_threshold))
        return is_event(PURCHASE) & coalesce(
            is_too_low, payload_field("revenue").isNotNull()
        )

    def has_implausible_time(self, now: datetime) -> Column:
        return ~col("ts").between(
            to_utc(now) - self.max_event_age, to_utc(now) + self.max_clock_lead
        )

    def is_revenue_drop(self, revenue: Column, previous_revenue: Column) -> Column:
        """Check whether revenue / previous_revenue < 1 - max_revenue_drop, avoiding division to stay exact."""
        threshold = previous_revenue * (1 - Decimal(str(self.max_revenue_drop)))
        is_drop = when(previous_revenue > 0, revenue < threshold).when(
            previous_revenue < 0, revenue > threshold
        )
        return coalesce(is_drop, lit(False))


def summarize_client_activity(events: DataFrame, large_gap: timedelta) -> DataFrame:
    """Return each client's event counts, number of gaps longer than `large_gap`, and whether its user agent varies.

    Time buckets are `large_gap` wide and cannot contain a longer gap, so only their first and last events are
    compared. Events with a null client form one group, whose gaps are not counted as they belong to no client.
    """
    agent_hash = when(col("user_agent").isNotNull(), xxhash64("user_agent"))
    measures = {
        "events": row_count(),
        "purchases": count_if_measure(is_event(PURCHASE)),
        "add_to_carts": count_if_measure(is_event(ADD_TO_CART)),
        "lowest_agent": min_measure(agent_hash),
        "highest_agent": max_measure(agent_hash),
    }
    buckets = events.groupBy(
        unified_client().alias(CLIENT_COLUMN),
        time_bucket("ts", large_gap).alias("slice"),
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *aggregate_measures(measures),
    )
    gap = col("first_ts") - lag("last_ts").over(
        Window.partitionBy(CLIENT_COLUMN).orderBy("slice")
    )
    is_large_gap = isnotnull(CLIENT_COLUMN) & (col("pause") > large_gap)
    return (
        buckets.withColumn("pause", gap)
        .groupBy(CLIENT_COLUMN)
        .agg(
            count_if(is_large_gap).alias("large_gaps"),
            *merge_partial_measures(measures),
        )
        .withColumn("agents_vary", col("lowest_agent") != col("highest_agent"))
        .drop("lowest_agent", "highest_agent")
    )


def _conditional_counts(**conditions: Column) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def _join_sorted_values(values: Column) -> Column:
    """Sort the array and join it with commas. Return null if it is empty."""
    return when(size(values) > 0, array_join(array_sort(values), ", "))


def _revenue_findings(
    daily_revenue: Column, rules: ValidationRules
) -> dict[str, Column]:
    """Count days with revenue <= 0 and list revenue drops, given a sorted array of purchase `day` and `revenue`."""
    drops = F.filter(
        daily_revenue,
        lambda x, i: rules.is_revenue_drop(
            x["revenue"], get(daily_revenue, i - 1)["revenue"]
        ),
    )
    return {
        "zero_days": size(F.filter(daily_revenue, lambda x: x["revenue"] <= 0)),
        "drop_days": _join_sorted_values(
            array_compact(drops["day"].cast("array<string>"))
        ),
    }


def _compute_key_totals(
    events: DataFrame, rules: ValidationRules, now: datetime
) -> DataFrame:
    excess_row_count = count("*") - count_distinct("pkey")
    return events.agg(
        *_conditional_counts(null_keys=isnull("pkey")),
        excess_row_count.alias("surplus_keys"),
    )


def _with_content_key(events: DataFrame) -> DataFrame:
    """Add `content`, a deduplication key that is equal for duplicate events and null for rows known to be unique."""
    is_candidate = col("is_contested")
    flagged = with_parsed_payload(
        find_duplicate_candidates(events, EVENT_DEDUP_KEY, keep_others=True),
        only=is_candidate,
    )
    return flagged.withColumn(
        "content", when(is_candidate, struct(*EVENT_DEDUP_KEY, canonical_payload()))
    )


def _compute_row_totals(
    events: DataFrame, rules: ValidationRules, now: datetime, count_copies: bool = False
) -> DataFrame:
    count_conditions = {
        "rows": lit(True),
        "null_times": isnull("ts"),
        "null_names": isnull("event_name"),
        "null_clients": isnull(unified_client()),
        "null_referrers": col("lacks_referrer"),
        "implausible_times": rules.has_implausible_time(now),
        "invalid_revenues": rules.has_invalid_revenue(),
        "invalid_payloads": col("is_invalid"),
        "bots": col("is_bot"),
    }
    # Reduce referrers and user agents to flags first, so duplicate detection does not carry the full strings.
    flagged = events.withColumns(
        {"lacks_referrer": isnull("referrer"), "is_bot": rules.is_bot()}
    )
    keyed, content_columns = (
        (_with_content_key(flagged), ["content"]) if count_copies else (flagged, [])
    )
    # Parse purchases separately, so Spark can skip all other payloads unless the validity check is selected.
    checked = with_parsed_payload(keyed).withColumn("is_invalid", has_invalid_payload())
    is_purchase = is_event(PURCHASE)
    day = to_date("ts")
    group_totals = (
        with_parsed_payload(checked, only=is_purchase)
        .groupBy(
            when(rules.has_unknown_name(), col("event_name")).alias("unknown_name"),
            is_purchase.alias("is_purchase"),
            when(is_purchase, day).alias("day"),
            *content_columns,
        )
        .agg(
            F.min("ts").alias("earliest"),
            F.max("ts").alias("latest"),
            F.sum(payload_revenue()).alias("revenue"),
            *_conditional_counts(**count_conditions),
        )
    )
    count_columns = list(count_conditions)
    if count_copies:
        count_columns.append("repeated_rows")
        group_totals = (
            group_totals.withColumn(
                "repeated_rows",
                when(isnotnull("content") & (col("rows") > 1), col("rows")),
            )
            .groupBy("unknown_name", "is_purchase", "day")
            .agg(
                F.min("earliest").alias("earliest"),
                F.max("latest").alias("latest"),
                F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                *(F.sum(name).alias(name) for name in count_columns),
            )
        )
    # Purchases with a null timestamp count as a separate day that sorts last.
    purchase_day = when(
        col("is_purchase"), struct(isnull("day").alias("undated"), "day", "revenue")
    )
    totals = group_totals.agg(
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        _join_sorted_values(collect_set("unknown_name")).alias("unknown_names"),
        sort_array(collect_list(purchase_day)).alias("purchase_days"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
    )
    return totals.withColumns(_revenue_findings(col("purchase_days"), rules))


def _compute_content_totals(
    events: DataFrame, rules: ValidationRules, now: datetime
) -> DataFrame:
    """Compute the row totals and `repeated_rows` in a single scan of the payloads."""
    return _compute_row_totals(events, rules, now, count_copies=True)


def _compute_client_totals(
    events: DataFrame, rules: ValidationRules, now: datetime
) -> DataFrame:
    # An anonymous purchase cannot be linked to any cart.
    has_no_cart = (col("add_to_carts") == 0) | isnull(CLIENT_COLUMN)
    return summarize_client_activity(events, rules.large_gap).agg(
        coalesce(F.sum("large_gaps"), lit(0)).alias("large_gaps"),
        *_conditional_counts(
            busy_clients=col("events") > rules.max_events_per_client,
            varying_clients=col("agents_vary"),
            orphans=(col("purchases") > 0) & has_no_cart,
        ),
    )


class _Check(NamedTuple):
    totals: Callable[[DataFrame, ValidationRules, datetime], DataFrame]
    check_type: str
    description: str
    details: Column
    fires: Column | bool = True

    def finding(self) -> Column:
        row = struct(
            lit(self.check_type).alias("check_type"),
            lit(self.description).alias("issue_description"),
            self.details.cast("string").alias("details"),
        )
        return when(lit(self.fires), row)


def _format_percentage(count_column: str) -> Column:
    """Format a count as a percentage of all rows, e.g. '0.2500%'. Integer division gives exact half-up rounding."""
    parts_per_million = expr(
        f"(CAST({count_column} AS DECIMAL(20)) * 2000000 + rows) DIV NULLIF(2 * rows, 0)"
    )
    return concat((parts_per_million * Decimal("0.0001")).cast("string"), lit("%"))


def _is_share_above(count_column: str, threshold: float) -> Column:
    return try_divide(count_column, "rows") > threshold


def _format_duration(duration: timedelta) -> str:
    """Format a duration, e.g. '1 day', '2 days', '06:00:00' or '1 day 06:00:00'."""
    days_part = (
        f"{duration.days} day{'' if duration.days == 1 else 's'}"
        if duration.days
        else ""
    )
    time_part = (
        str(duration.seconds * SECOND).zfill(8)
        if duration.seconds or not days_part
        else ""
    )
    return f"{days_part} {time_part}".strip()


def _checks(rules: ValidationRules, now: datetime) -> dict[str, _Check]:
    def report_always(compute_totals, check_type, description, value_column):
        return _Check(compute_totals, check_type, description, col(value_column))

    def report_if_nonzero(compute_totals, check_type, description, count_column):
        return _Check(
            compute_totals,
            check_type,
            description,
            col(count_column),
            col(count_column) > 0,
        )

    def check_null_share(field_name, count_column, threshold, suffix=""):
        details = concat(_format_percentage(count_column), lit(suffix))
        return _Check(
            _compute_row_totals,
            "Null Check",
            f"High nulls in {field_name}",
            details,
            _is_share_above(count_column, threshold),
        )

    latest_ts = col("latest")
    span_micros = unix_micros(latest_ts) - unix_micros("earliest")
    span_as_timestamp = timestamp_micros(span_micros)
    null_client_threshold = rules.max_null_client_share
    return {
        "null_key": report_always(
            _compute_key_totals, "PK Check", "Null Pkey", "null_keys"
        ),
        "duplicate_key": report_if_nonzero(
            _compute_key_totals, "PK Check", "Duplicate Pkey", "surplus_keys"
        ),
        "null_timestamp": check_null_share("timestamp", "null_times", 0),
        "null_event_name": check_null_share("event_name", "null_names", 0),
        "null_client": check_null_share(
            "unified client IDs",
            "null_clients",
            null_client_threshold,
            f" (> {null_client_threshold:.4%})",
        ),
        "null_referrer": check_null_share(
            "referrer", "null_referrers", rules.max_null_referrer_share
        ),
        "duplicate_rows": report_always(
            _compute_content_totals,
            "Duplicate Check",
            "Duplicate rows (non-PK)",
            "repeated_rows",
        ),
        "timestamp_range": report_always(
            _compute_row_totals,
            "Format Check",
            "Invalid/future timestamps",
            "implausible_times",
        ),
        "time_span": _Check(
            _compute_row_totals,
            "Format Check",
            f"Span >{_format_duration(rules.max_span)}",
            format_string(
                "%d days %s",
                unix_date(to_date(span_as_timestamp)),
                date_format(span_as_timestamp, "HH:mm:ss"),
            ),
            span_micros > to_micros(rules.max_span),
        ),
        "invalid_json": report_always(
            _compute_row_totals,
            "Format Check",
            "Invalid JSON in event_data",
            "invalid_payloads",
        ),
        "unknown_event_names": report_always(
            _compute_row_totals,
            "Constraint Check",
            "Invalid event_names",
            "unknown_names",
        ),
        "invalid_revenue": report_always(
            _compute_row_totals,
            "Constraint Check",
            f"Invalid revenues (<= {rules.revenue_threshold})",
            "invalid_revenues",
        ),
        "bot_traffic": _Check(
            _compute_row_totals,
            "Bot Check",
            "High bot traffic",
            format_string("%s (%d events)", _format_percentage("bots"), "bots"),
            _is_share_above("bots", rules.max_bot_share),
        ),
        "zero_revenue_days": report_if_nonzero(
            _compute_row_totals, "Anomaly Check", "Zero/low revenue days", "zero_days"
        ),
        "revenue_drops": _Check(
            _compute_row_totals,
            "Anomaly Check",
            "Revenue drops on dates",
            col("drop_days"),
            isnotnull("drop_days"),
        ),
        "freshness": _Check(
            _compute_row_totals,
            "Freshness Check",
            "Stale data",
            date_format(latest_ts, "yyyy-MM-dd HH:mm:ss"),
            latest_ts < now - rules.max_staleness,
        ),
        "client_outliers": report_always(
            _compute_client_totals,
            "Outlier Check",
            f"Excessive events/client (> {rules.max_events_per_client})",
            "busy_clients",
        ),
        # Always 0 when sorted by event time. `quality.out_of_order_arrivals` checks arrival order instead.
        "out_of_order": _Check(
            _compute_client_totals, "Session Check", "Out-of-order timestamps", lit(0)
        ),
        "large_gaps": report_always(
            _compute_client_totals,
            "Session Check",
            f"Large gaps (> {_format_duration(rules.large_gap)})",
            "large_gaps",
        ),
        "inconsistent_agents": report_always(
            _compute_client_totals,
            "Session Check",
            "Inconsistent user_agents",
            "varying_clients",
        ),
        "orphan_checkouts": report_always(
            _compute_client_totals, "Session Check", "Orphan checkouts", "orphans"
        ),
    }


def validate_events(
    events: DataFrame,
    rules: ValidationRules = ValidationRules(),
    now: datetime | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Run all checks, or those named in `only`, as of `now` (default: the current time) and return the findings.

    Eleven checks always report, even with a count of 0; the other ten report only when triggered. Aggregations
    that no selected check needs are skipped. The duplicate row check first writes row hashes to scratch storage.
    """
    now = to_utc(now or datetime.now(timezone.utc))
    checks = _checks(rules, now)
    if unknown_checks := set(only) - set(checks):
        raise ValueError(
            f"unknown checks {sorted(unknown_checks)}; choose from {list(checks)}"
        )
    findings_by_aggregation = defaultdict(list)
    for name in only or checks:
        findings_by_aggregation[checks[name].totals].append(checks[name].finding())
    if _compute_content_totals in findings_by_aggregation:
        findings_by_aggregation[_compute_content_totals] += findings_by_aggregation.pop(
            _compute_row_totals, []
        )
    reports = (
        compute_totals(events, rules, now).select(
            inline(array_compact(array(*findings)))
        )
        for compute_totals, findings in findings_by_aggregation.items()
    )
    return reduce(DataFrame.unionByName, reports)
