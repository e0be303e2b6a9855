"""Test identity stitching and Markov chains against Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from shoptrail.functions.events import CLIENT_COLUMN, PAGE_VIEW, PURCHASE
from shoptrail.operators import chains, markov
from shoptrail.operators.chains import GROUP_SIZE, MarkovChain
from shoptrail.operators.identity import stitch_identities
from shoptrail.operators.sessions import SESSION_GAP
from shoptrail.operators.staging import prepare_report_events
from shoptrail.schemas import COUNT, BOOLEAN, STRING, columns
from shoptrail.sources.datasets import raw_events
from tests.builders import make_edge_case_events, make_event, make_df
from tests.comparing import assert_same_rows, run_reference_sql

START, WON, LOST = range(3)
TRANSITIONS_SCHEMA = columns(state=STRING, next=STRING, converted=BOOLEAN, moves=COUNT)


def test_chain_and_star_graphs_each_resolve_to_one_identity(spark):
    chain = random.Random(0).sample([f"chain{i}" for i in range(150)], 150)
    star = ["hub", *(f"ray{i}" for i in range(100))]
    edges = [
        *pairwise(chain),
        *((leaf, "hub") for leaf in star),
        ("x", ""),
        ("", "y"),
        ("z", None),
        ("z", "z"),
    ]
    events = make_df(
        spark,
        [make_event(old_id, None, clientid=new_id) for old_id, new_id in edges * 2],
    )
    components = [chain, star, ["x"], ["y"], ["z"]]
    expected = [
        (member, min(component), len(component))
        for component in components
        for member in component
    ]
    assert_same_rows(stitch_identities(events), expected)


@pytest.fixture(scope="module")
def traced(spark):
    return prepare_report_events(make_df(spark, make_edge_case_events(900, seed=5)))


@pytest.fixture(scope="module")
def timelines(traced):
    events_by_client = defaultdict(list)
    for row in sorted(traced.collect(), key=lambda row: row.ts):
        events_by_client[row[CLIENT_COLUMN]].append(row)
    return list(events_by_client.values())


def until_purchase(events):
    first_purchase_ts = min(
        (row.ts for row in events if row.event_name == PURCHASE), default=None
    )
    return [
        row for row in events if not first_purchase_ts or row.ts <= first_purchase_ts
    ], (WON if first_purchase_ts else LOST)


def compute_conversion_probabilities(paths, removed_state=None):
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    probabilities, delta = defaultdict(float), 1
    while delta > 1e-15:
        updated = defaultdict(float, {WON: 1.0})
        for (state, next_state), count in transition_counts.items():
            updated[state] += (
                (state != removed_state)
                * probabilities[next_state]
                * count
                / outgoing_counts[state]
            )
        probabilities, delta = updated, max(
            updated[state] - probabilities[state] for state in updated
        )
    return probabilities


@pytest.mark.parametrize("group_size", [GROUP_SIZE, 4])
def test_removal_effects_match_brute_force_channel_removal(
    traced, timelines, group_size
):
    paths = []
    for events, outcome in map(until_purchase, timelines):
        touchpoints = sorted(
            (row.ts, row.channel) for row in events if row.channel != "direct"
        )
        channels = [
            channel for channel, _ in groupby(channel for _, channel in touchpoints)
        ]
        paths.append([START, *(channels or ["direct"]), outcome])
    journey_counts = Counter(channel for path in paths for channel in set(path[1:-1]))
    baseline = compute_conversion_probabilities(paths)[START]
    effects = {
        name: 1 - compute_conversion_probabilities(paths, name)[START] / baseline
        for name in journey_counts
    }
    conversions_per_effect = sum(path[-1] == WON for path in paths) / sum(
        effects.values()
    )
    expected = [
        (name, journey_counts[name], effect, effect * conversions_per_effect)
        for name, effect in effects.items()
    ]
    assert_same_rows(markov.markov_attribution(traced, group_size), expected)


def test_page_purchase_probabilities_match_reference(traced, timelines):
    paths = []
    for events in timelines:
        boundaries = [
            index
            for index in range(1, len(events))
            if events[index].ts - events[index - 1].ts > SESSION_GAP
        ]
        for start, end in pairwise([0, *boundaries, len(events)]):
            session, outcome = until_purchase(events[start:end])
            views = [
                row
                for row in session
                if row.event_name == PAGE_VIEW and row.page_url is not None
            ]
            pages = sorted(
                {(row.ts, row.page_url.split("?")[0].split("#")[0]) for row in views}
            )
            paths.append([*(page for _, page in pages), outcome])
    views, probabilities = Counter(
        page for path in paths for page in path[:-1]
    ), compute_conversion_probabilities(paths)
    expected = [(page, count, probabilities[page]) for page, count in views.items()]
    assert_same_rows(markov.page_purchase_probability(traced), expected)


def test_large_chain_matches_power_series_solution(spark):
    size, rng = 3000, np.random.default_rng(0)
    states = np.arange(size)
    successors = np.column_stack(
        [(states + 1) % size, (states - 1) % size, rng.integers(0, 10, size)]
    )
    successors[:10, 2] = rng.integers(20, size - 1, 10)
    conversions = rng.integers(0, 10, size)
    transitions = [
        (str(state), str(next_state), False, 1)
        for state in states
        for next_state in successors[state]
    ]
    transitions += [
        (str(state), None, converted, int(n if converted else 9 - n))
        for state, n in enumerate(conversions)
        for converted in (True, False)
    ]

    visits = np.eye(size)
    for _ in range(18):
        visits = sum(visits[column] for column in successors.T) / 12
        visits[states, states] += 1
    chain = MarkovChain(make_df(spark, transitions, TRANSITIONS_SCHEMA))
    probabilities = (visits * conversions).sum(axis=1) / 12
    assert_same_rows(
        chain.solve(), zip(map(str, states), probabilities, visits.diagonal())
    )
    assert_same_rows(
        chain.conversion_probability(), zip(map(str, states), probabilities)
    )


def test_solves_slowly_converging_cyclic_chain(spark, monkeypatch):
    monkeypatch.setattr(chains, "PATIENT_PASSES", 1)
    transitions = [
        ("", "b", False, 999_999),
        ("", None, True, 1),
        ("b", "", False, 999_999),
        ("b", None, False, 1),
    ]
    result_df = MarkovChain(
        make_df(spark, transitions, TRANSITIONS_SCHEMA)
    ).conversion_probability()
    assert_same_rows(result_df, [("", 1 / 1.999999), ("b", 0.999999 / 1.999999)])


def test_attributed_conversions_sum_to_buyer_count_with_many_channels(
    spark, large_data
):
    query = "SELECT count(DISTINCT unified_client) FROM result WHERE is_purchase"
    ((buyer_count,),) = run_reference_sql("traced_events", large_data, query)[1]
    attribution = markov.markov_attribution(
        prepare_report_events(raw_events(spark, large_data))
    ).collect()
    assert len(attribution) > 200 and all(
        0 <= row.removal_effect <= 1 for row in attribution
    )
    assert sum(row.conversions for row in attribution) == pytest.approx(buyer_count)


def test_attribution_and_page_probabilities_are_zero_without_purchases(spark):
    traced = prepare_report_events(
        make_df(spark, [make_event("a", "03-01", channel="ads", page_url="/a")])
    )
    assert markov.markov_attribution(traced).collect() == [("ads", 1, 0.0, 0.0)]
    assert markov.page_purchase_probability(traced).collect() == [("/a", 1, 0.0)]
