"""Test model accuracy on held-out data and recovery of effects injected into synthetic data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shoptrail.functions.channels import clean_channel
from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.models.anomalies import detect_feed_incidents
from shoptrail.models.attribution import fit_channel_lifts, learned_attribution
from shoptrail.models.bots import score_bot_behaviour
from shoptrail.models.forecast import forecast_hourly_volume
from shoptrail.models.propensity import purchase_propensity
from shoptrail.models.segments import COUNT_FEATURES, client_segments
from shoptrail.operators.staging import label_events, prepare_report_events
from shoptrail.queries import models
from shoptrail.sources.datasets import raw_events
from tests.builders import at, make_edge_case_events, make_event, make_df, make_purchase
from tests.comparing import assert_same_rows, run_reference_sql


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_propensity_predicts_purchases_after_cutoff(spark, large_data):
    query = """
        SELECT unified_client, count(*) FILTER (ts < '2025-03-06') AS n, bool_or(is_purchase AND ts >= '2025-03-06')
        FROM result WHERE ts >= '2025-02-27' AND ts < '2025-03-09' GROUP BY 1 HAVING n > 0"""
    ground_truth = run_reference_sql("traced_events", large_data, query)[1]
    scored = models.purchase_propensity(spark, large_data).toPandas()
    assert_same_rows(
        zip(scored[CLIENT_COLUMN], scored.recent_events),
        [row[:2] for row in ground_truth],
    )
    labels = scored[CLIENT_COLUMN].isin(
        [client for client, _, purchased in ground_truth if purchased]
    )
    assert area_under_roc(scored.score, labels) >= 0.75
    assert scored.score.mean() == pytest.approx(labels.mean(), rel=0.2)


def test_propensity_does_not_leak_post_cutoff_events(spark):
    events_df = prepare_report_events(make_df(spark, make_edge_case_events(1500)))
    pre_cutoff_df = events_df.where(col("ts") < models.CUTOFF)
    assert_same_rows(
        purchase_propensity(pre_cutoff_df, models.CUTOFF),
        purchase_propensity(events_df, models.CUTOFF),
    )


def test_bot_model_detects_bots_from_behaviour(spark, large_data):
    query = "SELECT unified_client, bool_or(is_bot) FROM result WHERE unified_client IS NOT NULL GROUP BY 1"
    scored = models.bot_behaviour_model(spark, large_data).toPandas()
    assert_same_rows(
        zip(scored[CLIENT_COLUMN], scored.declared_bot),
        run_reference_sql("labelled_events", large_data, query)[1],
    )
    assert scored.score.between(0, 1).all()
    assert area_under_roc(scored.score, scored.declared_bot) >= 0.9


def test_bot_score_does_not_leak_own_label(spark):
    def score_client(user_agent):
        events_df = make_df(
            spark,
            [
                *make_edge_case_events(600),
                make_event("suspect", None, user_agent=user_agent),
            ],
        )
        return (
            score_bot_behaviour(events_df)
            .where(col(CLIENT_COLUMN) == "suspect")
            .first()
        )

    crawler_row = score_client("Crawler")
    browser_row = score_client("Browser")
    assert crawler_row.declared_bot and not browser_row.declared_bot
    assert crawler_row.score == pytest.approx(browser_row.score)


def test_segments_are_compact_and_stable(spark, large_data):
    clients = client_segments(
        prepare_report_events(raw_events(spark, large_data))
    ).toPandas()
    query = """
        SELECT unified_client, count(*), sum(page_views), sum(add_to_carts), sum(purchases)
        FROM result WHERE unified_client IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        clients.iloc[:, :-1].itertuples(index=False),
        run_reference_sql("sessions_rebuild", large_data, query)[1],
    )
    log_features = np.log1p(clients[list(COUNT_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(clients.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clients.segment).mean() >= 0.99
    assert (
        squared_distances[clients.index, clients.segment].sum()
        <= 0.4 * scaled_features.size
    )


@pytest.mark.parametrize("kinds", [1, 5])
def test_few_distinct_client_profiles_get_one_segment_each(spark, kinds):
    events = [
        make_event(f"{prefix}{kind}", "03-01")
        for prefix in "ab"
        for kind in range(kinds)
        for _ in range(kind + 1)
    ]
    segments_df = client_segments(prepare_report_events(make_df(spark, events)))
    assert_same_rows(
        segments_df.select("page_views", "segment"),
        [(kind + 1, kind) for kind in range(kinds)] * 2,
    )


@pytest.mark.parametrize("size", ["small_data", "medium_data", "large_data"])
def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, request, size):
    data_dir = request.getfixturevalue(size)
    query = """
        SELECT count(*) FILTER (event_date = '2025-03-08'), count(*) FILTER (event_date < '2025-03-08') / 13
        FROM result WHERE NOT is_bot AND event_date BETWEEN '2025-02-23' AND '2025-03-08' GROUP BY hour(ts), device"""
    actual, baseline = np.array(
        run_reference_sql("labelled_events", data_dir, query)[1]
    ).T
    forecast = models.hourly_volume_forecast(spark, data_dir).toPandas()
    assert len(forecast) == 72 and forecast.actual_events.sum() == actual.sum()
    assert (
        forecast.actual_events - forecast.expected_events
    ).abs().sum() <= 1.1 * np.abs(actual - baseline).sum()


def test_forecast_models_weekends_and_ignores_outliers_and_target_day(spark):
    volumes = {
        "02-15": 1,
        "03-01": 40,
        "03-02": 40,
        "03-03": 20,
        "03-04": 500,
        "03-05": 20,
        "03-06": 20,
        "03-08": 3,
    }
    events = [
        make_event("a", f"{day} 09:30")
        for day, volume in volumes.items()
        for _ in range(volume)
    ]
    forecast_df = forecast_hourly_volume(
        label_events(make_df(spark, events)), date(2025, 3, 8)
    )
    assert_same_rows(
        forecast_df.where("expected_events > 0"),
        [(at("03-08 09:00"), "desktop", 3, 40.0)],
    )


def test_forecast_uses_history_of_any_age(spark):
    forecast_df = forecast_hourly_volume(
        label_events(make_df(spark, [make_event("a", "01-04 09:30")] * 7)),
        date(2025, 12, 6),
    )
    assert_same_rows(
        forecast_df.where("expected_events > 0"),
        [(at("12-06 09:00"), "desktop", 0, 7.0)],
    )


def test_hundredth_most_frequent_channel_gets_its_own_lift(spark):
    events = []
    for rank, channel in enumerate(
        [None, *(f"channel {rank}" for rank in range(1, 101))]
    ):
        for i in range(5000 if rank == 0 else 500 - rank):
            events.append(make_event(f"{rank}-{i}", "03-01", channel=channel))
            if i % (2 if rank == 100 else 10) == 0:
                events.append(make_purchase(f"{rank}-{i}", "03-02", f"{rank}-{i}", 10))
    lifts = dict(
        fit_channel_lifts(
            prepare_report_events(make_df(spark, events))
        ).by_channel.collect()
    )
    assert lifts.pop("channel 100") == pytest.approx(math.log(9), abs=0.15)
    assert len(lifts) == 99 and max(lifts.values()) < 0.1


def test_learned_attribution_recovers_true_lifts_and_allocates_all_revenue(spark):
    rand = random.Random(0).random
    true_lifts = {"strong": 1.5, "weak": 0.5, "useless": 0.0}
    events = []
    for client in map(str, range(8000)):
        touched_channels = [channel for channel in true_lifts if rand() < 0.4]
        events += [
            make_event(client, "03-01", channel=channel)
            for channel in [None, *touched_channels]
        ]
        if rand() < 1 / (1 + math.exp(2 - sum(map(true_lifts.get, touched_channels)))):
            events.append(
                make_purchase(client, "03-02", client, 10, "payment provider")
            )
    attribution = learned_attribution(
        prepare_report_events(make_df(spark, events))
    ).toPandas()
    learned_lifts = np.log(attribution.groupby("channel").odds_ratio.max()).to_dict()
    assert learned_lifts == pytest.approx(true_lifts | {"direct": 0}, abs=0.15)
    assert np.allclose(
        attribution.groupby("transaction_id").attributed_revenue.sum(), 10
    )


def test_learned_attribution_covers_every_sample_order(spark, medium_data):
    orders = run_reference_sql(
        "unique_orders",
        medium_data,
        "SELECT transaction_id, coalesce(revenue, 0)::DOUBLE FROM result",
    )[1]
    attribution = models.learned_attribution(spark, medium_data).toPandas()
    assert attribution.share.between(0, 1).all()
    assert_same_rows(
        attribution.groupby("transaction_id").attributed_revenue.sum().items(), orders
    )


def test_feed_incidents_match_injected_faults_exactly(spark):
    rng, events = np.random.default_rng(0), []
    for hour in range(10 * 24):
        ts = at("03-01") + timedelta(hours=hour)
        seasonality = 1 + math.sin(hour * math.pi / 12) / 3
        for channel, user_agent, volume in (
            ("ads", "Desk", 150),
            ("ads", "iPad", 25),
            ("mail", "Desk", 25),
        ):
            if channel == "mail" and 100 <= hour < 108:
                continue
            referrer = None if user_agent == "iPad" and 50 <= hour < 56 else "r"
            revenue = 0 if user_agent == "iPad" and 170 <= hour < 180 else 20
            event_count = rng.poisson(volume * seasonality)
            purchase_count = rng.binomial(event_count, 0.3)
            events += [
                make_event(
                    "a", ts, channel=channel, user_agent=user_agent, referrer=referrer
                )
            ] * (event_count - purchase_count)
            events += [
                make_purchase(
                    "a",
                    ts,
                    "t",
                    revenue,
                    channel,
                    user_agent=user_agent,
                    referrer=referrer,
                )
            ] * purchase_count
    incidents = detect_feed_incidents(
        label_events(make_df(spark, events), clean_channel), at("03-11")
    ).toPandas()
    for column in ("started_at", "ended_at"):
        incidents[column] = (incidents[column] - at("03-01")) // pd.Timedelta(hours=1)
    leaf_incidents = incidents.query("channel != '(all)' and device != '(all)'")
    expected = [
        ("ads", "tablet", "null_referrers", "high", 50, 56),
        ("mail", "desktop", "events", "low", 100, 108),
        ("ads", "tablet", "revenue", "low", 170, 180),
    ]
    assert_same_rows(leaf_incidents.iloc[:, :6].itertuples(index=False), expected)
    assert incidents.missed_by_fixed_limits.all()


def test_detects_ongoing_outage_low_volume_channel_fault_and_revenue_in_cents(spark):
    events = [make_event("a stray", "01-01")]
    for hour in range(8 * 24):
        ts = at("03-01") + timedelta(hours=hour)
        is_down = hour >= 7 * 24
        events += [make_event("a", ts, channel="ads", referrer="r")] * (
            25 if is_down else 500
        )
        events += (
            [
                make_purchase(
                    "a", ts, "t", 2000 if 90 <= hour < 93 else 20, "ads", referrer="r"
                )
            ]
            * 3
            * (not is_down)
        )
        events += [
            make_event(
                "a", ts, channel="tiny", referrer=None if 30 <= hour < 36 else "r"
            )
        ] * 2
    incidents_df = detect_feed_incidents(
        label_events(make_df(spark, events), clean_channel), at("03-09 05:30")
    )
    detected = {
        tuple(row) for row in incidents_df.select(*incidents_df.columns[:6]).collect()
    }
    assert (
        "(all)",
        "(all)",
        "events",
        "low",
        at("03-08"),
        at("03-09 05:00"),
    ) in detected
    assert (
        "tiny",
        "desktop",
        "null_referrers",
        "high",
        at("03-02 06:00"),
        at("03-02 12:00"),
    ) in detected
    assert (
        "ads",
        "desktop",
        "revenue",
        "high",
        at("03-04 18:00"),
        at("03-04 21:00"),
    ) in detected
