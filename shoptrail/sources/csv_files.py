"""Read CSV files whose headers vary between files (schema drift).

Spark's built-in reader maps columns by position, which silently misaligns such files, and reads each multiline file
in a single task. This module parses every record against the header of its own file instead.
"""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    lit,
    size,
    when,
)

from shoptrail.functions.csv_text import field_count, split_fields
from shoptrail.sources.csv_records import scan_records
from shoptrail.sources.feeds import list_file_metadata
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table

# Strings that represent null in extracts, in addition to the empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "None")

# Quoted fields may span lines and escape quotes by doubling them. Backslashes and whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvRecords(NamedTuple):
    """The result of reading CSV files.

    `accepted` has one string column per header name, and `too_long` holds records with more fields than their
    header. `source` names the file URI column in both: `source_file`, unless that collides with a header name.
    """

    accepted: DataFrame
    too_long: DataFrame
    source: str


class CsvTable(Table):
    """A table stored as CSV files with a header row."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(quoteAll=True, **CSV_OPTIONS)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("csv").options(**CSV_OPTIONS)


def header_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def make_unique_name(name: str, existing_names: Collection[str]) -> str:
    """Append underscores to `name` until it no longer collides with `existing_names`."""
    while name in existing_names:
        name += "_"
    return name


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> CsvRecords:
    """Read the given files and directories recursively, parsing each file with its own header.

    Records end in LF or CRLF, and empty records are skipped. Missing columns, missing trailing fields, empty fields
    and `null_tokens` become null. All other values are unchanged.
    """
    headers, records = scan_records(spark, paths)
    # Materialize the headers so the optimizer knows their size and can broadcast them if they are small enough.
    headers = materialize(headers, "csv-headers")
    header = col("header")
    record_text = col("record_text")
    distinct_headers = sorted(
        headers.select(header).distinct().select(header, split_fields(header)).collect()
    )
    layouts = [_normalize_column_names(fields) for _, fields in distinct_headers]
    column_names = list(dict.fromkeys(name for layout in layouts for name in layout))
    source_col_name = make_unique_name("source_file", column_names)

    def lookup_by_layout(values: list[int]) -> Column:
        return get(lit(values).cast("array<int>"), "layout")

    def extract_field(name: str) -> Column:
        field = get(
            "fields",
            lookup_by_layout(
                [layout.index(name) if name in layout else -1 for layout in layouts]
            ),
        )
        return when(~field.isin("", *null_tokens), field).alias(name)

    layout_index = (
        array_position(
            lit([row.header for row in distinct_headers]).cast("array<string>"), header
        )
        - 1
    )
    records = records.join(
        headers.select("file_path", layout_index.cast("int").alias("layout")),
        "file_path",
    )
    header_width = lookup_by_layout(list(map(len, layouts)))
    source_file = col("file_path").alias(source_col_name)
    # Wrap the split in explode() so it runs once per record, even though the filter and every column reference it.
    parsed_df = records.withColumn("fields", explode(array(split_fields(record_text))))
    return CsvRecords(
        parsed_df.filter(size("fields") <= header_width).select(
            source_file, *map(extract_field, column_names)
        ),
        records.filter(~col("fits") & (field_count(record_text) > header_width)).select(
            source_file, record_text
        ),
        source_col_name,
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `uri` of every file in `paths`, searching directories recursively."""
    return list_file_metadata(spark, paths).select("uri")


def to_literal_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark's readers match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, suffixing duplicates with their position and generating names for blanks."""
    column_names = []
    for position, name in enumerate(header, start=1):
        name = name or f"column_{position}"
        while name in column_names:
            name = f"{name}_{position}"
        column_names.append(name)
    return column_names
