"""Shared Spark helpers for the corpus operators: session configuration, checkpointing and document keys."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, min_by, struct, xxhash64

from shoptrail.session import configure
from shoptrail.sources.scratch import new_scratch_path

# These only affect speed and memory, so values already set on the session take precedence.
TEXT_SPARK_CONF = {
    # Text rows are large, so use small batches for both the Parquet reader and Python workers.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark configuration and the defaults for large texts."""
    for key, value in TEXT_SPARK_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return configure_for_text(spark).read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def checkpoint_stage(df: DataFrame, stage_name: str) -> DataFrame:
    """Write a large intermediate result under `spark.checkpoint.dir` and read it back.

    Later steps start from these files, whichever executors are lost, so the step's shuffles are released.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, stage_name)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies documents even if ids are null or reused. It sorts by id, nulls last."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("content"),
    ).alias("document")


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row of `docs`, with all columns, per `document` key marked `kept` in any row of `decisions`.

    Every row must have a decision. Among rows with the same id and text, the one whose other columns sort first
    when cast to a string is kept.

    Most documents are unique and kept, so only dropped or duplicated keys are joined, using a shuffle hash join to
    avoid sorting the texts. This set of keys grows with the corpus, so it is not broadcast.
    """
    summary_df = decisions.groupBy("document").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    exceptions_df = checkpoint_stage(
        summary_df.filter(~col("kept") | (col("rows") > 1)), "exceptions"
    ).hint("shuffle_hash")
    keyed_df = docs.select(
        document_key(id_column, text_column), struct("*").alias("row")
    )
    unique_df = keyed_df.join(exceptions_df, "document", "left_anti")
    duplicates_df = keyed_df.join(exceptions_df.filter("kept"), "document", "left_semi")
    # Group by the key's fields rather than the struct so that Spark can still split a skewed key in the join.
    first_row = min_by("row", col("row").dropFields(text_column).cast("string")).alias(
        "row"
    )
    return unique_df.select("row.*").union(
        duplicates_df.groupBy("document.id", "document.content")
        .agg(first_row)
        .select("row.*")
    )
