"""Data skew tests: use Spark's event log to check that no single task processes an entire hot key.

A third of the events are duplicates of one purchase, and another third belong to one client. Broadcast joins
are disabled and size thresholds are scaled down so that Spark plans the small input as it would a large one.
For the reports that join orders to channels, one client has all orders and thousands of channels.
"""

import json
import random
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import timedelta
from multiprocessing import get_context

import pyarrow.parquet as pq
import pytest

from shoptrail.plans.loading import load_landing_table
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries.catalog import QUERIES
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from shoptrail.session import start_session
from tests.builders import make_arrow_table, at, make_event, make_purchase

HOT_KEY_ROWS = 20_000

QUERY_NAMES = (
    "rejected_key_rows",
    "deduplicate_events",
    "validate_client_behaviour",
    "out_of_order_arrivals",
    "event_sessions",
    "sessions_rebuild",
    "attribution_rebuild",
    "attribution_by_time",
    "page_transitions",
)

CHANNELS, DAYS, ORDERS_A_DAY = 2000, 56, 8
JOURNEY_QUERY_NAMES = (
    "order_touchpoints",
    "conversion_paths",
    "learned_attribution",
    "channel_first_vs_last",
    "attribution_multi_touch",
)

SETTINGS = {
    "spark.master": "local[*]",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.shuffle.compress": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.maxPartitionBytes": "200k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}


def make_skewed_events():
    rng = random.Random(0)
    events = [
        make_purchase("copied", "03-01 10:00", "copied", 1, pkey="copied")
    ] * HOT_KEY_ROWS
    for i in range(2 * HOT_KEY_ROWS):
        client = rng.choice(["busy", f"c{i // 10}"])
        ts = at("02-23") + timedelta(days=14 * rng.random())
        fields = {"pkey": f"k{i}", "page_url": f"/p{i % 50}?gclid={i}"}
        is_purchase = i % 10 == 0
        events.append(
            make_purchase(client, ts, f"t{i}", 1, **fields)
            if is_purchase
            else make_event(client, ts, **fields)
        )
    return rng.sample(events, len(events))


def make_many_channel_events():
    touchpoints = [
        make_event(
            "busy", at("01-01") + timedelta(DAYS * n / CHANNELS), channel=f"c{n}"
        )
        for n in range(CHANNELS)
    ]
    order_times = (
        at("01-01") + timedelta(n / ORDERS_A_DAY) for n in range(DAYS * ORDERS_A_DAY)
    )
    return touchpoints + [make_purchase("busy", ts, f"t{ts}", 1) for ts in order_times]


def run_queries(folder):
    dir_settings = {
        "spark.eventLog.dir": f"{folder}/log",
        "spark.checkpoint.dir": f"{folder}/shared",
    }
    spark = start_session(SETTINGS | dir_settings)
    for name in QUERY_NAMES + JOURNEY_QUERY_NAMES:
        spark.sparkContext.setLocalProperty("query", name)
        result_df = QUERIES[name](
            spark, folder if name in QUERY_NAMES else f"{folder}/journeys"
        )
        result_df.write.format("noop").mode("append").save()
    spark.sparkContext.setLocalProperty("query", "landing")
    tables = Warehouse(spark)
    load_landing_table([f"{folder}/events.csv"], tables.landing, tables.long_records)
    spark.stop()


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    """Return task metrics by query: shuffle records read, input records read and max output rows of any operator."""
    folder = tmp_path_factory.mktemp("skewed")
    (folder / "log").mkdir()
    (folder / "journeys").mkdir()
    pq.write_table(
        make_arrow_table(make_skewed_events(), RECEIVED_EVENTS_SCHEMA),
        folder / "raw_events.parquet",
        row_group_size=2000,
    )
    pq.write_table(
        make_arrow_table(make_many_channel_events(), RECEIVED_EVENTS_SCHEMA),
        folder / "journeys" / "raw_events.parquet",
    )
    (folder / "events.csv").write_text(
        "client_id,event_data\n" + 'a,"{""k"": 1}"\n' * HOT_KEY_ROWS * 2
    )
    # Event logging needs a dedicated SparkContext, which requires a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        executor.submit(run_queries, str(folder)).result()

    query_by_stage = {}
    tasks_by_query = defaultdict(list)
    for entry in map(
        json.loads, next(folder.glob("log/local-*")).read_text().splitlines()
    ):
        if entry["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[entry["Stage Info"]["Stage ID"]] = entry["Properties"][
                "query"
            ]
        elif entry["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in entry:
            metrics, accumulators = (
                entry["Task Metrics"],
                entry["Task Info"]["Accumulables"],
            )
            output_row_counts = (
                int(acc["Update"])
                for acc in accumulators
                if acc["Name"] == "number of output rows"
            )
            task = Counter(
                shuffled=metrics["Shuffle Read Metrics"]["Total Records Read"],
                scanned=metrics["Input Metrics"]["Records Read"],
                produced=max(output_row_counts, default=0),
            )
            tasks_by_query[query_by_stage[entry["Stage ID"]]].append(task)
    return tasks_by_query


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_shuffle_read_per_task_is_under_half_of_hot_key_rows(tasks, name):
    assert 0 < max(task["shuffled"] for task in tasks[name]) < HOT_KEY_ROWS / 2


@pytest.mark.parametrize("name", JOURNEY_QUERY_NAMES)
def test_output_per_task_is_under_half_of_hot_client_order_channel_pairs(tasks, name):
    pair_count = ORDERS_A_DAY * 7 * CHANNELS
    assert 0 < max(task["produced"] for task in tasks[name]) < pair_count / 2


def test_single_csv_file_is_split_across_tasks_and_scanned_once(tasks):
    records_read = [task["scanned"] for task in tasks["landing"]]
    # The CSV is scanned once. Each materialized record is then read for the table and at most once for the quarantine.
    assert (
        max(records_read) < HOT_KEY_ROWS * 2
        and sum(records_read) < 3 * HOT_KEY_ROWS * 2
    )
