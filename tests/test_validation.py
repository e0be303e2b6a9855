"""Tests for event validation against manually calculated results."""

from datetime import datetime, timedelta

import pytest

from shoptrail.functions.events import ADD_TO_CART, PURCHASE
from shoptrail.operators.validation import ValidationRules, validate_events
from tests.builders import at, make_event, make_df, make_purchase

NOW = at("03-20 00:00")

# Synthetic events, including one intentionally malformed payload. Together they violate every rule.
EVENTS = [
    make_event(
        "a",
        "03-01 10:00",
        ADD_TO_CART,
        pkey="k1",
        event_data='{"x":1,"y":2}',
        user_agent="1",
        referrer="r",
    ),
    make_event(
        "a",
        "03-01 10:00",
        ADD_TO_CART,
        pkey="k2",
        event_data='{"y":2, "x":1.0}',
        user_agent="2",
    ),
    make_purchase(None, "03-01 11:00", None, 100, pkey="k3", clientid="a"),
    make_purchase(None, "03-02 11:00", None, 50, pkey="k4", clientid="a"),
    make_purchase("b", "03-04 09:00", None, 0, pkey="k5", user_agent="ExampleSpider"),
    make_purchase(None, "03-05 09:00", None, "20", pkey="k5"),
    make_event(
        "b", datetime(2024, 3, 5, 9), event_data="{broken", user_agent="ExampleSpider"
    ),
    make_event("c", None, pkey="k8"),
    make_event(None, "03-01 12:00", None, pkey="k9"),
    make_event("d", "03-01 12:00", "mystery", pkey="k10"),
]


def findings(spark, events, *only, **rules):
    findings_df = validate_events(
        make_df(spark, events), ValidationRules(**rules), NOW, only
    )
    return dict(findings_df.select("issue_description", "details").collect())


def test_reports_all_21_findings(spark):
    assert findings(spark, EVENTS) == {
        "Null Pkey": "1",
        "Duplicate Pkey": "2",
        "High nulls in timestamp": "10.0000%",
        "High nulls in event_name": "10.0000%",
        "High nulls in unified client IDs": "20.0000% (> 10.0000%)",
        "High nulls in referrer": "90.0000%",
        "Duplicate rows (non-PK)": "2",
        "Invalid/future timestamps": "1",
        "Span >14 days": "365 days 00:00:00",
        "Invalid JSON in event_data": "1",
        "Invalid event_names": "mystery",
        "Invalid revenues (<= 0)": "1",
        "High bot traffic": "20.0000% (2 events)",
        "Zero/low revenue days": "1",
        "Revenue drops on dates": "2025-03-04",
        "Stale data": "2025-03-05 09:00:00",
        "Excessive events/client (> 100)": "0",
        "Out-of-order timestamps": "0",
        "Large gaps (> 1 day)": "1",
        "Inconsistent user_agents": "1",
        "Orphan checkouts": "2",
    }


def test_custom_thresholds_change_descriptions_and_counts(spark):
    rules = {
        "revenue_threshold": 20.5,
        "max_events_per_client": 3,
        "large_gap": timedelta(minutes=45),
    }
    assert findings(
        spark, EVENTS, "invalid_revenue", "client_outliers", "large_gaps", **rules
    ) == {
        "Invalid revenues (<= 20.5)": "2",
        "Excessive events/client (> 3)": "1",
        "Large gaps (> 00:45:00)": "3",
    }


def test_values_equal_to_threshold_are_not_flagged(spark):
    events = [make_event("a", "03-05 00:00", referrer="")] * 10 + [
        make_event(None, "03-19 00:00")
    ] * 2
    events += [make_event("a", "03-19 00:00")] * 7 + [
        make_event("a", "03-19 00:00", user_agent="bot")
    ]
    assert (
        findings(
            spark,
            events,
            "null_client",
            "null_referrer",
            "bot_traffic",
            "time_span",
            "freshness",
        )
        == {}
    )


def test_percentages_round_half_up(spark):
    events = [make_event("a", None)] + [make_event("a", "03-01 00:00")] * 127
    assert findings(spark, events, "null_timestamp") == {
        "High nulls in timestamp": "0.7813%"
    }


def test_non_numeric_revenue_is_invalid_but_missing_revenue_is_not(spark):
    events = [
        make_purchase("a", None, "t", "free"),
        make_purchase("a", None, "t", None),
        make_event("a", None, PURCHASE),
    ]
    assert findings(spark, events, "invalid_revenue") == {
        "Invalid revenues (<= 0)": "1"
    }


def test_revenue_drops_skip_missing_days_and_null_or_zero_baselines(spark):
    daily_revenue = {
        "03-01": 100,
        "03-04": 49,
        "03-05": None,
        "03-06": 1,
        "03-07": 0,
        "03-08": -10,
        "03-09": 5,
    }
    events = [
        make_purchase("a", day, "t", revenue) for day, revenue in daily_revenue.items()
    ] + [make_purchase("a", None, "t", 0)]
    assert findings(spark, events, "zero_revenue_days", "revenue_drops") == {
        "Zero/low revenue days": "3",
        "Revenue drops on dates": "2025-03-04, 2025-03-07, 2025-03-09",
    }


def test_unexpected_purchase_event_name_is_reported_once_and_revenue_still_counts(
    spark,
):
    assert findings(
        spark,
        EVENTS[:6],
        "unknown_event_names",
        "revenue_drops",
        expected_event_names=[ADD_TO_CART],
    ) == {
        "Invalid event_names": PURCHASE,
        "Revenue drops on dates": "2025-03-04",
    }


def test_duplicates_with_nulls_and_malformed_payloads_count_in_all_totals(spark):
    # Synthetic events, including one intentionally malformed payload.
    events = [
        *[make_event(None, None, None)] * 3,
        *[make_event("a", "03-01", event_data="{broken")] * 2,
        *[make_purchase("a", "03-01", "t", 10)] * 2,
        make_purchase(None, "03-01", "t", 10, clientid="a"),
        make_purchase("a", "03-01", "other", 10),
        make_purchase("a", "03-02", "later", 19),
    ]
    assert findings(
        spark,
        events,
        "duplicate_rows",
        "invalid_json",
        "null_timestamp",
        "revenue_drops",
    ) == {
        "Duplicate rows (non-PK)": "7",
        "Invalid JSON in event_data": "2",
        "High nulls in timestamp": "30.0000%",
        "Revenue drops on dates": "2025-03-02",
    }
    assert findings(spark, [], "duplicate_rows") == {"Duplicate rows (non-PK)": "0"}


def test_unknown_check_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown checks"):
        findings(spark, [], "spelling")
