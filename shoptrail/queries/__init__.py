"""Predefined jobs and reports. Each is a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the datasets defined in `sources.datasets` and is read-only. A job that writes tables stores
them under its `root`, or in new directories under `spark.checkpoint.dir` by default, and returns the rows read
back from storage. Rerunning a job with the same `root` is idempotent: it resumes after an interruption and
ingests any data added since the previous run.
"""

from datetime import date, datetime, timezone

# Default reporting period and run time for the queries.
FIRST_DAY = date(2025, 2, 23)
LAST_DAY = date(2025, 3, 8)
RUN_DATE = date(2025, 3, 9)
NOW = datetime(2025, 3, 9, 6, tzinfo=timezone.utc)
