"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from shoptrail.operators.staging import prepare_report_events
from shoptrail.operators.summaries import (
    build_daily_client_sketches,
    find_heavy_hitters,
    estimate_reach_between,
)
from shoptrail.queries import summaries
from tests.builders import make_event, make_df
from tests.comparing import run_reference_sql


@pytest.fixture(scope="module")
def visits(large_data):
    query = "SELECT event_date, clean_channel, unified_client FROM result WHERE unified_client IS NOT NULL"
    return run_reference_sql("labelled_events", large_data, query)[1]


def test_daily_and_weekly_reach(spark, large_data, visits):
    clients_by_channel = defaultdict(lambda: defaultdict(list))
    for day, channel, client in visits:
        if day:
            clients_by_channel[channel][day].append(client)
    rows = summaries.approx_client_reach(spark, large_data).collect()
    assert len(rows) == sum(map(len, clients_by_channel.values()))
    for row in rows:
        clients_by_day = clients_by_channel[row.channel]
        weekly_clients = {
            client
            for day in clients_by_day
            if 0 <= (row.event_date - day).days < 7
            for client in clients_by_day[day]
        }
        assert row.events == len(clients_by_day[row.event_date])
        assert row.clients_day == pytest.approx(
            len(set(clients_by_day[row.event_date])), rel=0.05, abs=2
        )
        assert row.clients_week == pytest.approx(len(weekly_clients), rel=0.05, abs=2)


def test_reach_over_date_range_counts_distinct_clients(spark):
    events = [
        make_event("", "03-01"),
        make_event("a", "03-01"),
        make_event("a", "03-02"),
        make_event("b", "03-03"),
    ]
    sketches_df = build_daily_client_sketches(
        prepare_report_events(make_df(spark, events))
    )
    assert estimate_reach_between(
        sketches_df, date(2025, 3, 1), date(2025, 3, 2)
    ).collect() == [("direct", 2)]


def test_channel_overlap(spark, large_data, visits):
    event_counts = Counter(channel for _, channel, _ in visits)
    major_channels = sorted(
        channel
        for channel in event_counts
        if 100 * event_counts[channel] >= len(visits)
    )
    clients_by_channel = {
        name: {client for _, channel, client in visits if channel == name}
        for name in major_channels
    }
    rows = sorted(summaries.approx_channel_overlap(spark, large_data).collect())
    assert [row[:2] for row in rows] == list(combinations(major_channels, 2))
    for a, b, *estimates in rows:
        union_size = len(clients_by_channel[a] | clients_by_channel[b])
        intersection_size = len(clients_by_channel[a] & clients_by_channel[b])
        assert estimates == pytest.approx(
            [union_size, intersection_size], abs=max(2, 0.05 * union_size)
        )


def test_session_quantiles(spark, large_data):
    query = """
        SELECT session_start::DATE, device, list_sort(list((epoch_us(session_end) - epoch_us(session_start)) / 1e6))
        FROM result WHERE unified_client IS NOT NULL GROUP BY ALL"""
    durations_by_group = {
        (day, device): durations
        for day, device, durations in run_reference_sql(
            "sessions_rebuild", large_data, query
        )[1]
    }
    rows = summaries.approx_session_quantiles(spark, large_data).collect()
    assert len(rows) == len(durations_by_group)
    for day, device, session_count, *estimates in rows:
        durations, rank_tolerance = (
            durations_by_group[day, device],
            0.005 * session_count + 1,
        )
        assert session_count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank = durations.index(estimate)
            assert (
                rank + 1 - rank_tolerance
                <= quantile * session_count
                <= rank + durations.count(estimate) + rank_tolerance
            )


def test_heavy_hitters_on_sample_data(spark, large_data):
    query = (
        "SELECT unified_client AS client, user_agent, page_url, referrer FROM result"
    )
    columns, events = run_reference_sql("labelled_events", large_data, query)
    exact_counts = Counter(
        item for row in events for item in zip(columns, row) if item[1] is not None
    )
    estimated_counts = {
        row[:2]: row.events
        for row in summaries.approx_heavy_hitters(spark, large_data).collect()
    }
    assert {
        item for item in exact_counts if exact_counts[item] >= 0.005 * len(events)
    } <= set(estimated_counts)
    for item, estimate in estimated_counts.items():
        assert exact_counts[item] >= 0.004 * len(events)
        assert estimate == pytest.approx(exact_counts[item], abs=0.001 * len(events))


def test_heavy_hitters_at_threshold_in_high_cardinality_column(spark):
    bucket = col("id") % 10_000
    url = (
        when(bucket < 50, "")
        .when(bucket < 89, "just too rare")
        .otherwise(col("id").cast("string"))
    )
    null_columns = dict.fromkeys(
        ["client_id", "clientid", "user_agent", "referrer"], lit(None).cast("string")
    )
    events_df = spark.range(0, 400_000, 1, 20).withColumns(
        {"page_url": url, **null_columns}
    )
    assert find_heavy_hitters(events_df).collect() == [
        ("page_url", "", pytest.approx(2000, abs=400))
    ]
