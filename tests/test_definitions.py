"""Test that every query runs on empty input and returns the row count its SQL definition implies."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.queries.catalog import QUERIES
from tests.builders import write_datasets

EMPTY_INPUT_ROW_COUNTS = {
    "validate_event_data": 11,
    "validate_with_parameters": 11,
    "validate_keys_and_duplicates": 2,
    "validate_formats_and_freshness": 2,
    "validate_values_and_bots": 2,
    "validate_client_behaviour": 5,
    "session_gap_sensitivity": 5,
    "run_time_sensitivity": 5,
    "health_daily_upsert": 1,
    "health_backfill": 14,
    "daily_run": 1,
    "daily_runs_to_dashboard": 1 + 2 + 3,
    "hourly_volume_forecast": 72,
}


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield a future of (columns, rows) for each selected query. Queries run concurrently to save time."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


class TestWithoutData:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(tmp_path_factory):
        return write_datasets(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", list(QUERIES))
    def test_query_returns_expected_row_count(self, results, name):
        _, rows = results[name].result()
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
