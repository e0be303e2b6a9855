"""Restore CSV extracts from the archive table that stores their records.

Large extracts are split into parts so they can be written in parallel, and each part starts with the header.
A part's directory name identifies its source extract.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    replace,
    struct,
    translate,
    try_to_timestamp,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from shoptrail.schemas import COUNT, DATE, STRING, columns
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table

_RESTORED_PATH_PATTERN = r"/extract=([\d-]*)_\d+_([^/]*)/[^/]*$"
_FILENAME_DATE_PATTERN = r"(\d{8})[^/]*$"

_PARTS_SCHEMA = columns(
    file_path=STRING,
    part=COUNT,
    header=columns(record_no=COUNT, file_date=DATE, record_text=STRING),
    first=COUNT,
    last=COUNT,
    checksum=COUNT,
)


class _ExtractFiles(Table):
    """A text table that writes each part to a single file, sorted by record number."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.repartition("extract").sortWithinPartitions(
            "extract", "record_no"
        )
        return (
            sorted_df.drop("record_no")
            .write.format("text")
            .option("maxRecordsPerFile", 0)
        )


def _find_new_parts(records: DataFrame, planned_parts: DataFrame) -> DataFrame:
    """Group records beyond `planned_parts` into new parts. The query fails if already planned records have changed."""
    file_stats = planned_parts.groupBy("file_path").agg(
        F.max("last").alias("known"), bit_xor("checksum").alias("expected")
    )
    is_planned = col("record_no") <= col("known")
    has_changed = isnull("part") & (col("checksum") != col("expected"))
    error_message = format_string(
        "records of %s have changed since they were restored; use a new root",
        "file_path",
    )
    return (
        records.join(file_stats, "file_path", "left")
        .groupBy(
            "file_path",
            "expected",
            when(is_planned, None).otherwise(col("part")).alias("part"),
        )
        .agg(
            F.min(struct("record_no", "file_date", "record_text")).alias("header"),
            F.min("record_no").alias("first"),
            F.max("record_no").alias("last"),
            bit_xor(xxhash64("record_no", "record_text")).alias("checksum"),
        )
        .withColumn("header", F.min("header").over(Window.partitionBy("file_path")))
        .filter(
            when(has_changed, raise_error(error_message)).otherwise(isnotnull("part"))
        )
    )


def _build_csv_lines(records: DataFrame, parts: DataFrame) -> DataFrame:
    # Replace '%' with '~', since partition directory names and URIs would each escape it again.
    encoded_path = translate(
        replace(url_encode("file_path"), lit("*"), lit("%2A")), "%", "~"
    )
    file_date = coalesce(col("header.file_date").cast("string"), lit(""))
    parts = parts.withColumn("extract", concat_ws("_", file_date, "part", encoded_path))
    output_cols = ["extract", "record_no", "record_text"]
    record_no = col("record_no")
    is_data_row = record_no.between(col("first"), col("last")) & (
        record_no > col("header.record_no")
    )
    data_rows = records.join(parts, ["file_path", "part"]).filter(is_data_row)
    return (
        parts.select("extract", "header.*")
        .select(output_cols)
        .unionByName(data_rows.select(output_cols))
    )


def restore_extracts(
    records: DataFrame, output_dir: str, records_per_part: int = 200_000
) -> list[str]:
    """Write the archived records missing from `output_dir` as CSV files and return all of its data directories.

    Extracts may be new or have appended records; changes to previously restored records raise an error. Parts are
    recorded in a manifest before they are written, so a restart writes identical parts.
    """
    spark = records.sparkSession
    records = records.withColumn(
        "part", F.abs(expr(f"record_no DIV {records_per_part:d}"))
    )
    files = _ExtractFiles(spark, output_dir, partition_by=["extract"])
    manifest = Table(spark, f"{output_dir}_parts", _PARTS_SCHEMA)
    new_parts = _find_new_parts(records, manifest.read())
    if (
        not manifest.exists()
        or not (new_parts := materialize(new_parts, "extract-parts")).isEmpty()
    ):
        manifest.append(new_parts, f"delivery-{len(manifest.labels())}")
    for label in sorted(set(manifest.labels()) - set(files.labels())):
        files.append(_build_csv_lines(records, manifest.written_under(label)), label)
    return files.folders()


def parse_extract_path(uri: Column) -> Column:
    """Return the original path of a restored file, or the URI unchanged for any other file."""
    original_path = url_decode(
        translate(regexp_extract(uri, _RESTORED_PATH_PATTERN, 2), "~", "%")
    )
    return when(uri.rlike(_RESTORED_PATH_PATTERN), original_path).otherwise(uri)


def parse_extract_date(uri: Column) -> Column:
    """Return the archived date of a restored file, falling back to the date in a name like `events_20250223.csv`."""
    return coalesce(
        regexp_extract(uri, _RESTORED_PATH_PATTERN, 1).try_cast("date"),
        try_to_timestamp(
            regexp_extract(uri, _FILENAME_DATE_PATTERN, 1), lit("yyyyMMdd")
        ).cast("date"),
    )
