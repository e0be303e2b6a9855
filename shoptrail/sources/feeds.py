"""Point-in-time snapshots of Parquet datasets that grow between runs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptrail.schemas import FEED_FILES_SCHEMA


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of the rows as a hex string, for change detection."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
    return f"{int(df.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"


def list_file_metadata(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the URI, size and modification time of the files in `paths` without opening them."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return files.select("_metadata.file_path", "length", "modificationTime").toDF(
        *FEED_FILES_SCHEMA.names
    )


@dataclass(frozen=True)
class Feed:
    """A dataset snapshot: its `rows`, their source `files`, and a `version` fingerprint of the file listing."""

    rows: DataFrame
    files: DataFrame
    version: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: bool,
    ) -> "Feed":
        """Take a snapshot of `paths`. Spark lists files on each load, so retry if any arrive between the two loads."""
        while True:
            files = list_file_metadata(spark, paths)
            df = spark.read.load(list(paths), "parquet", schema, **options)
            if len(files.inputFiles()) >= len(df.inputFiles()):
                return cls(df, files, compute_fingerprint(files))

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Return the rows from the given `files`. Files older than all of them are pruned without being opened."""
        min_modified = timestamp_micros(
            lit(files.agg(F.min(unix_micros("modified"))).first()[0]).cast("long")
        )
        recent_df = self.rows.filter(
            col("_metadata.file_modification_time") >= min_modified
        )
        return (
            recent_df.withColumn("uri", col("_metadata.file_path"))
            .join(files, "uri", "left_semi")
            .drop("uri")
        )
