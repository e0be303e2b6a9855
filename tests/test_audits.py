"""Tests for the revenue reconciliation and attribution drift audits."""

from datetime import date
from decimal import Decimal

from shoptrail.functions.events import PURCHASE
from shoptrail.operators.audits import attribution_drift, reconcile_basket_revenue
from shoptrail.operators.staging import stage_events
from shoptrail.schemas import STORED_ATTRIBUTION_SCHEMA
from tests.builders import make_event, make_df, make_purchase
from tests.comparing import assert_same_rows

MARCH_1 = date(2025, 3, 1)


def test_reconciles_only_fully_parseable_baskets(spark):
    valid_item = {"quantity": 2, "price": 5}
    overflow_item = {"quantity": 10**8, "price": 10**13}
    orders = [
        (10, [valid_item]),
        (10.01, [valid_item]),
        (12, [valid_item]),
        (0, [valid_item, valid_item]),
        (None, [valid_item]),
    ]
    orders += [
        (7, []),
        (7, "none"),
        (7, [valid_item, {"quantity": 1}]),
        (7, [overflow_item]),
    ]
    events = [
        make_event("a", "03-01", PURCHASE, payload={"revenue": revenue, "items": items})
        for revenue, items in orders
    ]
    reconciled_df = reconcile_basket_revenue(stage_events(make_df(spark, events)))
    assert_same_rows(reconciled_df, [(MARCH_1, 9, 5, 3, Decimal("32.01"), 60, 30)])


def test_classifies_each_type_of_attribution_drift(spark):
    events = [
        make_purchase("a", "03-01", transaction_id, 5)
        for transaction_id in ("agrees", "repriced", "unstored")
    ]
    rows = [
        ("agrees", 5, MARCH_1),
        ("repriced", 4, MARCH_1),
        ("phantom", 5, MARCH_1),
        ("older", 5, date(2025, 1, 1)),
    ]
    stored_rows = [
        (transaction_id, Decimal(revenue), "direct", "direct", day, day)
        for transaction_id, revenue, day in rows * 2
    ]
    drift_df = attribution_drift(
        make_df(spark, stored_rows, STORED_ATTRIBUTION_SCHEMA),
        stage_events(make_df(spark, events)),
        [MARCH_1],
    )
    expected = [
        ("repriced", "outdated"),
        ("unstored", "missing"),
        ("phantom", "unsupported"),
    ]
    assert_same_rows(drift_df.select("transaction_id", "problem"), expected)
