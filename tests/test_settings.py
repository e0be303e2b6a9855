"""Test how the library configures and uses a caller-provided SparkSession."""

from datetime import date

import pytest

from shoptrail.operators.staging import stage_events
from shoptrail.plans.warehouse import Warehouse
from shoptrail.session import configure, overriding, run_concurrently
from tests.builders import make_event, make_df


def test_configure_enforces_utc_and_preserves_user_tuning(spark):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with overriding(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo", max_writers_key: "3"}
    ):
        configure(spark)
        assert stage_events(
            make_df(spark, [make_event("a", "03-01 23:00")])
        ).first().event_date == date(2025, 3, 1)
        assert spark.conf.get(max_writers_key) == "3"


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_table_path_can_be_set_outside_warehouse_root(spark):
    tables = Warehouse(spark, "/warehouse", health="/monitoring/log")
    assert (tables.sessions.path, tables.health.path) == (
        "/warehouse/sessions",
        "/monitoring/log",
    )
    with pytest.raises(ValueError, match="no tables named"):
        Warehouse(spark, "/warehouse", wealth="/monitoring/log")
