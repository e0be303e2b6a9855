"""Test primary key enforcement: every event is either accepted or rejected with a reason."""

import pytest
from pyspark.sql.functions import collect_set

from shoptrail.operators.ingest import ARRIVAL_ORDER, deduplicate_by_key
from shoptrail.plans.loading import append_new_events
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from shoptrail.session import overriding
from shoptrail.sources.scratch import materialize
from shoptrail.streaming.loading import KeyIndex, enforce_key
from tests.builders import make_arrow_table, make_event, make_df
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("keyless", [0, 1, 3])
def test_null_keys_are_rejected_without_extra_scan(spark, keyless):
    pairs = [
        ("single", "a"),
        ("shared", "a"),
        ("shared", "a"),
        ("shared", "b"),
        *[(None, "c")] * keyless,
    ]
    rows = [make_event(client, "03-01 10:00", pkey=key) for key, client in pairs]
    events_df = materialize(
        spark.createDataFrame(make_arrow_table(rows, RECEIVED_EVENTS_SCHEMA)), "events"
    )
    accepted_df, rejected_df = deduplicate_by_key(events_df, ARRIVAL_ORDER)

    assert_same_rows(accepted_df.select("pkey"), [("single",), ("shared",)])
    expected_rejections = [
        ("shared", "repeat"),
        ("shared", "conflict"),
        *[(None, "null_key")] * keyless,
    ]
    assert_same_rows(rejected_df.select("pkey", "reason"), expected_rejections)
    assert not set(rejected_df.inputFiles()) & set(events_df.inputFiles())


def make_events_with_keys(*keys):
    return [make_event("a", "03-01 10:00", pkey=key) for key in keys]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_first_batch_is_scanned_three_times_and_later_batch_four_times(
    spark, tables, broadcast_limit
):
    process_batch = enforce_key(
        make_df(spark, []), tables.admitted, tables.rejected
    ).step
    scan_counts = []
    for label, keys in {"first": "abb", "second": "acdd"}.items():
        rows_read = spark.sparkContext.accumulator(0)
        rdd = spark.sparkContext.parallelize(make_events_with_keys(*keys), 1).map(
            lambda row, rows_read=rows_read: rows_read.add(1) or row
        )
        with overriding(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            process_batch(spark.createDataFrame(rdd, RECEIVED_EVENTS_SCHEMA), label)
        scan_counts.append(rows_read.value / len(keys))
    assert scan_counts == [3, 4]


@pytest.mark.parametrize("keyless", [1, 2])
def test_later_batches_record_rejection_reasons_for_null_existing_and_duplicate_keys(
    spark, tables, keyless
):
    tables.admitted.append(
        make_df(spark, make_events_with_keys("old", "old", "", None))
    )
    batch = make_events_with_keys(
        "old", "old", "", "Old", "new", "new", *[None] * keyless
    ) + [make_event("b", "03-02", pkey="new")]
    for label, rows in {"empty": [], "mixed": batch}.items():
        append_new_events(
            make_df(spark, rows), tables.admitted, tables.rejected, ARRIVAL_ORDER, label
        )

    assert_same_rows(
        tables.admitted.written_under("mixed").select("pkey", "client_id"),
        [("Old", "a"), ("new", "a")],
    )
    known_key_rejections = [(key, "known_key") for key in ("old", "old", "")]
    expected_rejections = [
        *known_key_rejections,
        ("new", "repeat"),
        ("new", "conflict"),
        *[(None, "null_key")] * keyless,
    ]
    assert_same_rows(
        tables.rejected.read().select("pkey", "reason"), expected_rejections
    )


def test_key_index_prunes_buckets_unless_batch_covers_nearly_all(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(KeyIndex, "SLOTS", 16)
    keys = [f"k{i}" for i in range(200)]
    tables.admitted.append(make_df(spark, make_events_with_keys(*keys)), "first")

    def get_candidate_keys(*batch_keys):
        candidates_df = KeyIndex(tables.admitted).among(
            make_df(spark, make_events_with_keys(*batch_keys)), "second"
        )
        return set(candidates_df.agg(collect_set("pkey")).first()[0])

    assert get_candidate_keys() == set()
    assert get_candidate_keys(*keys) == set(keys)
    assert (
        {"k0", "k1", "k2"}
        <= get_candidate_keys(*["k0"] * 100, "k1", "k2")
        == get_candidate_keys("k0", "k1", "k2")
        < set(keys)
    )
