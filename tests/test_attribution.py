"""Tests for attribution, its upsert and daily health metrics, using journeys at the lookback window boundaries."""

from datetime import date
from decimal import Decimal

from shoptrail.operators import clicks
from shoptrail.operators.attribution import build_attribution, upsert_attribution
from shoptrail.operators.journeys import Journeys
from shoptrail.operators.monitoring import build_health_rows
from shoptrail.operators.multi_touch import compute_multi_touch_attribution
from shoptrail.operators.staging import stage_events, prepare_report_events
from shoptrail.schemas import ATTRIBUTION_SCHEMA, STORED_ATTRIBUTION_SCHEMA
from tests.builders import at, make_event, make_df, make_purchase
from tests.comparing import assert_same_rows

MARCH_1, MARCH_2, MARCH_3 = (date(2025, 3, day) for day in (1, 2, 3))

EVENTS = [
    make_event("a", "02-22 11:59:59.999999", channel="aaa"),
    make_event("a", "02-22 12:00", channel="zeta"),
    make_event("a", "02-28 09:00", channel="meta"),
    make_purchase("a", "03-01 12:00", "T1", 100),
    make_event("a", "03-01 12:00:00.000001", channel="zzz", user_agent="Robot"),
    make_purchase(None, "03-01 13:00", "T2", 50, user_agent="Spider"),
    make_event("b", "02-22 13:59:59.999999", channel="stale"),
    make_purchase("b", "03-01 14:00", "T3", 30, "email"),
    make_purchase("b", "03-01 14:01", "T3", 30, "email"),
]


def test_attribution_selects_channels_alphabetically_within_seven_day_lookback(spark):
    expected = [
        ("T1", 100, "direct", "zeta", MARCH_1),
        ("T3", 30, "email", "email", MARCH_1),
    ]
    assert_same_rows(
        build_attribution(stage_events(make_df(spark, EVENTS)), [MARCH_1]), expected
    )


def test_time_based_attribution_uses_last_click_before_purchase(spark):
    attributed_df = clicks.attribute_by_time(
        Journeys.of(prepare_report_events(make_df(spark, EVENTS)))
    )
    expected = [
        ("T1", MARCH_1, 100, "zeta", "meta", "meta", 168.0),
        ("T3", MARCH_1, 30, *["email"] * 3, 0.0),
    ]
    assert_same_rows(attributed_df, expected)


def test_health_rows_reconcile_and_include_days_without_events(spark):
    staged_df = stage_events(make_df(spark, EVENTS))
    expected = [
        (MARCH_1, 130, 2, 5, at("03-01 14:01"), 12.0, 210, 80, 1, 20.0),
        (MARCH_2, 0, 0, 0, None, None, 0, 0, 0, None),
    ]
    assert_same_rows(
        build_health_rows(
            staged_df,
            build_attribution(staged_df),
            [MARCH_1, MARCH_2],
            at("03-02 02:01"),
        ),
        expected,
    )


def test_multi_touch_splits_order_revenue_under_three_models(spark):
    events = [
        make_event("a", "03-01", channel="first"),
        *[make_event("a", "03-02", channel="middle")] * 2,
        make_event("a", "03-03", channel="middle"),
        make_purchase("a", "03-04", "shared", 150, "last"),
        make_purchase("b", "03-04", "alone", 7),
    ]
    expected = [
        ("first", 1, 37.5, 10.0, 60.0),
        ("middle", 1, 75.0, 60.0, 30.0),
        ("last", 1, 37.5, 80.0, 60.0),
        ("direct", 1, 7.0, 7.0, 7.0),
    ]
    assert_same_rows(
        compute_multi_touch_attribution(
            Journeys.of(prepare_report_events(make_df(spark, events)))
        ),
        expected,
    )


def test_upsert_preserves_original_date_and_is_idempotent(spark):
    def make_row(transaction_id, revenue, channel, *dates):
        return transaction_id, revenue and Decimal(revenue), channel, channel, *dates

    unchanged_rows = [
        make_row("other", 1, "old", MARCH_1, MARCH_2),
        make_row(None, 2, "old", MARCH_1, MARCH_2),
    ]
    stored_rows = [
        *unchanged_rows,
        *[make_row("resent", 3, "old", MARCH_1, MARCH_2)] * 2,
        make_row(None, 4, "old", MARCH_2, MARCH_2),
    ]
    batch = [
        ("resent", None, "new"),
        ("", None, "unpriced"),
        ("", -1, "highest"),
        (None, 5, "new"),
        (None, 6, "new"),
    ]
    expected = [
        *unchanged_rows,
        *[make_row("resent", None, "new", MARCH_1, MARCH_3)] * 2,
        *(make_row(*values, MARCH_2, MARCH_3) for values in batch[2:]),
    ]
    attributed_df = make_df(
        spark, [make_row(*values, MARCH_2) for values in batch], ATTRIBUTION_SCHEMA
    )
    for existing_rows in (stored_rows, expected):
        revision = upsert_attribution(
            make_df(spark, existing_rows, STORED_ATTRIBUTION_SCHEMA),
            attributed_df,
            [MARCH_2],
        )
        assert_same_rows(revision.rows, expected)
        assert_same_rows(revision.kept.union(revision.removed), existing_rows)
