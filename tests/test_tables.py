"""Tests for atomic, idempotent table commits and shared scratch storage."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from shoptrail.schemas import COUNT, STRING, columns
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import KeyedTable, ChangelogTable, ChangeSet, Table
from tests.builders import make_df
from tests.comparing import to_sorted_tuples

SCHEMA = columns(key=STRING, value=COUNT)


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, values.items(), SCHEMA)


def test_labelled_append_is_idempotent(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, ["key"])
    assert not table.exists() and to_sorted_tuples(table.read()) == []
    for label, batch_df in (
        ("monday", rows(a=1)),
        ("monday", rows(a=2)),
        ("quiet", rows()),
        ("friday", rows(b=3)),
    ):
        table.append(batch_df, label)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]
    assert to_sorted_tuples(table.written_under("friday")) == [("b", 3)]


def test_replace_can_overwrite_its_source_table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, starts_from=rows(a=1))
    table.append(rows(b=2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") * 10))
    assert to_sorted_tuples(table.read()) == [("a", 10), ("b", 20)]
    assert to_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(a=1))
    failing_col = when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(lit("b").alias("key"), failing_col.alias("value")),
            "retried",
        )
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(rows(c=3), "retried")
    assert to_sorted_tuples(table.read()) == [("c", 3)]


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"], max_commits=2)
    for batch_df in (rows(a=1, b=1, c=1), rows(a=2), rows(b=None), rows(d=4)):
        table.upsert(batch_df)
    assert to_sorted_tuples(table.read()) == [("a", 2), ("b", None), ("c", 1), ("d", 4)]
    assert len(table.folders()) == 2


def test_changelog_compaction_preserves_net_changes_and_duplicates(
    spark, tmp_path, rows
):
    table = ChangelogTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.max_commits = 3
    table.replace(rows(a=1, b=None).union(rows(a=1)))
    for value in range(2, 7):
        table.change(
            table.read().filter(f"key = 'c' OR value IS NULL AND {value} = 4"),
            rows(c=value),
        )
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 1), ("c", 6)]
    assert len(table.folders()) <= 3


def test_row_count_tracks_changes_with_nulls_and_duplicates(spark, tmp_path, rows):
    table = ChangelogTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert to_sorted_tuples(table.row_count()) == [(0,)]
    table.starts_from = rows(a=1, b=None).union(rows(a=1))
    assert to_sorted_tuples(table.row_count()) == [(3,)]
    table.change(rows(a=1, b=None), rows(c=2))
    assert to_sorted_tuples(table.row_count()) == [(table.read().count(),)] == [(2,)]


def test_new_revision_supersedes_last_commit(spark, tmp_path, rows):
    table = ChangelogTable(spark, str(tmp_path), SCHEMA)
    table.starts_from = rows(a=0)
    for value, label in enumerate(
        ["monday.1", "monday.2", "tuesday.1", "tuesday.2", "tuesday.2"], start=1
    ):
        table.revise(
            lambda stored_df: ChangeSet(stored_df, stored_df.limit(0), rows(a=value)),
            label,
        )
    assert to_sorted_tuples(table.read()) == [("a", 0), ("a", 2), ("a", 4)]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows(a=1), "example").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
