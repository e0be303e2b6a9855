"""Test the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from shoptrail.operators.session_refresh import find_stale_sessions
from shoptrail.operators.validation import validate_events
from shoptrail.plans.intake import load_new_rows
from shoptrail.queries.catalog import QUERIES
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from shoptrail.session import overriding
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.feeds import Feed
from tests.builders import make_arrow_table, make_event


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "validate_event_data",
        "event_sessions",
        "session_funnel",
        "order_touchpoints",
        "attribution_multi_touch",
    ],
)
def test_no_python_udfs_or_keyless_joins(spark, small_data, plan, name):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        plan(QUERIES[name](spark, small_data)),
    )


def test_sessions_scan_once_and_aggregate_before_both_shuffles(spark, small_data, plan):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        plan(QUERIES["sessions_by_time"](spark, small_data)),
        re.MULTILINE,
    )
    assert nodes.count("Scan") == 1
    assert [
        nodes[index - 1][-9:] for index, node in enumerate(nodes) if node == "Exchange"
    ] == ["Aggregate"] * 2


def test_null_share_checks_prune_unused_columns(spark, small_data, plan):
    (schema,) = re.findall(
        "ReadSchema: (.*)", plan(QUERIES["validate_null_shares"](spark, small_data))
    )
    assert re.findall(r"(\w+):", schema) == [
        "client_id",
        "referrer",
        "ts",
        "event_name",
        "clientid",
    ]


def test_revenue_and_row_checks_share_one_scan(spark, small_data, plan):
    events_df = read_dataset(spark, small_data, "raw_events")
    findings_df = validate_events(
        events_df,
        only=["invalid_json", "bot_traffic", "zero_revenue_days", "revenue_drops"],
    )
    assert len(re.findall("ReadSchema", plan(findings_df))) == 1


def test_full_validation_scans_payloads_once(spark, small_data, plan):
    findings_df = validate_events(read_dataset(spark, small_data, "raw_events"))
    assert len(re.findall("ReadSchema: .*event_data", plan(findings_df))) == 1


def test_duplicate_check_does_not_shuffle_referrer_or_user_agent(
    spark, small_data, plan
):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(validate_events(read_dataset(spark, small_data, "raw_events")))
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan_text))
    assert "event_data#" in shuffle_inputs and not re.search(
        r"\b(referrer|user_agent)#", shuffle_inputs
    )


def test_row_count_of_updated_table_reads_one_column(spark, small_data, tables, plan):
    stored_df = read_dataset(spark, small_data, "stored_attribution")
    tables.attribution.change(stored_df.limit(0), stored_df.limit(3))
    plan_text = plan(tables.attribution.row_count())
    assert re.findall("ReadSchema: (.*)", plan_text) == ["struct<copies:bigint>"]
    assert "hashpartitioning" not in plan_text


def test_incremental_load_selects_new_rows_without_shuffle(
    spark, tmp_path, tables, plan
):
    def load(df, label):
        assert "hashpartitioning" not in plan(df)
        tables.received.append(df, label)

    for i in range(2):
        pq.write_table(
            make_arrow_table([make_event(None, None)] * 2, RECEIVED_EVENTS_SCHEMA),
            tmp_path / f"{i}.parquet",
        )
        load_new_rows(
            Feed.at(spark, [str(tmp_path)], RECEIVED_EVENTS_SCHEMA),
            [tables.received],
            load,
        )
    assert tables.received.read().count() == 4


def test_order_filter_is_pushed_down_and_no_filter_parses_json(spark, small_data, plan):
    plan_text = plan(QUERIES["unique_orders"](spark, small_data))
    assert re.search(r"PushedFilters: .*event_name,checkout_completed", plan_text)
    assert not re.search("Condition : .*parseJson", plan_text)


def test_single_day_staging_read_prunes_partitions(spark, small_data, plan):
    staged_df = QUERIES["stage_events"](spark, small_data)
    stored_df = read_dataset(spark, small_data, "stored_sessions")
    plan_text = plan(find_stale_sessions(stored_df, staged_df, date(2025, 3, 8)))
    assert re.search("PartitionFilters: .*event_date.*2025-03-08", plan_text)
