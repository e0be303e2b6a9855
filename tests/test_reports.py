"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date

import pytest

from shoptrail.functions.events import (
    ADD_TO_CART,
    CHECKOUT_START,
    EMAIL_SIGNUP,
    PAGE_VIEW,
    PURCHASE,
)
from shoptrail.queries.catalog import QUERIES
from tests.builders import at, write_datasets, make_event, make_purchase
from tests.comparing import assert_same_rows

MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, events: QUERIES[name](
        spark, write_datasets(tmp_path, raw_events=events)
    )


def test_funnel_counts_steps_only_in_order(report):
    steps = (PAGE_VIEW, ADD_TO_CART, CHECKOUT_START, PURCHASE)
    minutes_by_client = {
        "at once": (0, 0, 0, 0),
        "cart first": (2, 1, 3, 4),
        "buys early": (0, 1, 3, 2),
        "leaves": (0, 1, 32),
    }
    events = [
        make_event(client, f"03-01 10:{minute:02d}", name)
        for client, step_minutes in minutes_by_client.items()
        for name, minute in zip(steps, step_minutes)
    ]
    assert_same_rows(
        report("session_funnel", events), [("direct", "desktop", 5, 4, 3, 2, 1, 2)]
    )


def test_abandoned_cart_counts_as_recovered_only_within_a_week(report):
    events = [
        *[make_event("a", "03-01 09:00", ADD_TO_CART)] * 2,
        *(
            make_event("a", "03-01 10:00", name)
            for name in (ADD_TO_CART, CHECKOUT_START, EMAIL_SIGNUP)
        ),
        make_event("a", "03-08 10:00", ADD_TO_CART),
        make_purchase("a", "03-08 10:00", "t", 5),
        make_event(None, "03-01 10:00", ADD_TO_CART),
    ]
    expected = [
        ("a", 1, at("03-01 09:00"), 2, False, False, None),
        ("a", 2, at("03-01 10:00"), 1, True, True, at("03-08 10:00")),
    ]
    assert_same_rows(report("abandoned_carts", events), expected)


def test_cohort_retention_counts_distinct_clients_by_calendar_day(report):
    events = [
        make_event("a", "03-01 23:59"),
        make_event("b", "03-01"),
        make_event("c", "03-02"),
        make_event(None, "03-01"),
    ]
    events += [make_purchase("a", "03-02 00:01", "t", 5)] * 2 + [
        make_event("b", "03-04")
    ]
    expected = [
        (MARCH_1, 0, 2, 2, 0, 1.0),
        (MARCH_1, 1, 2, 1, 1, 0.5),
        (MARCH_1, 3, 2, 1, 0, 0.5),
    ]
    assert_same_rows(
        report("cohort_retention", events), [*expected, (MARCH_2, 0, 1, 1, 0, 1.0)]
    )


def test_email_conversion_counts_orders_within_a_week_of_first_signup(report):
    signups = {"a": ["03-01 10:00", "03-02"], "b": ["03-01 12:00"], "c": ["03-02"]}
    events = [
        make_event(client, ts, EMAIL_SIGNUP)
        for client, timestamps in signups.items()
        for ts in timestamps
    ] + [
        make_purchase("a", "03-01 13:00", "first", 10),
        make_purchase("a", "03-08 10:00", "just in time", 5),
        make_purchase("a", "03-08 10:00:01", "too late", 99),
        make_purchase("b", "03-01 12:00", "at once", None),
        *(make_purchase("c", ts, "resent", 99) for ts in ("03-01", "03-03")),
    ]
    expected = [(MARCH_1, 2, 2, 3, 15, 1.5), (MARCH_2, 1, 0, 0, 0, None)]
    assert_same_rows(report("email_popup_conversion", events), expected)


def test_reconciliation_splits_raw_revenue_into_anonymous_attributed_and_duplicate(
    report,
):
    events = [
        *[make_purchase("a", "03-01", "t", 10)] * 3,
        make_purchase(None, "03-01", "u", 4),
        make_purchase("a", "03-01", "v", "free"),
        make_purchase("a", "03-02", "t", 12),
        make_purchase("b", "03-02", "u", 4),
        make_purchase("b", None, "w", 99),
    ]
    expected = [(MARCH_1, 5, 1, 34, 4, 10, 20, 0), (MARCH_2, 2, 0, 16, 0, 16, 0, 12)]
    assert_same_rows(report("reconciliation_breakdown", events), expected)


def test_identity_stitching_recovers_first_click_across_chained_ids(report):
    events = [
        make_event("old", "03-01 09:59", channel="too early"),
        make_event("old", "03-01 10:00", channel="ads"),
        make_event("old", None, clientid="middle"),
        make_event("middle", None, clientid="new"),
        make_event("new", "03-07", channel="mail"),
        make_purchase("new", "03-08 10:00", "t", 10),
        make_purchase("alone", "03-08", "u", 5),
    ]
    expected = [
        ("t", 10, "middle", "ads", "mail", at("03-01 10:00")),
        ("u", 5, "alone", "direct", "direct", at("03-08")),
    ]
    assert_same_rows(report("stitched_attribution", events), expected)
