"""SparkSession setup, including the settings that affect correctness and performance."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These affect correctness, so they are always applied.
REQUIRED_SETTINGS = {
    # Compute all dates and hours in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Treat CSV headers that differ only in case as distinct columns.
    "spark.sql.caseSensitive": "true",
    # Accept payloads with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values already set on the session take precedence.
TUNING_SETTINGS = {
    # Split skewed join partitions across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task write several date partitions concurrently, sorting only if it exceeds this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # Listing a few months of daily partitions is faster on the driver than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Case-insensitive matching only involves ASCII, and ICU's tables take seconds to load on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_OVERRIDE_LOCK = Lock()


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings. Call this once before using the library with an existing session."""
    _apply_settings(
        spark,
        {name: spark.conf.get(name, value) for name, value in TUNING_SETTINGS.items()}
        | REQUIRED_SETTINGS,
    )
    return spark


def start_session(options: dict[str, str] | None = None) -> SparkSession:
    """Start a configured session. Master, memory and partition counts come from `options` or the cluster."""
    defaults = {
        "spark.app.name": "shoptrail",
        "spark.ui.enabled": "false",
        # Jobs with many stages overflow the default 100 entries and would recompile on every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every expression costs more than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return configure(
        SparkSession.builder.config(map=defaults | (options or {})).getOrCreate()
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, e.g. while starting a streaming query, which keeps its own copy."""
    with _OVERRIDE_LOCK:
        previous = {name: spark.conf.get(name) for name in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, previous)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results, re-raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
