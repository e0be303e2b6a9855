"""Split CSV files of any size into records with a single parallel scan of their lines.

Quoted fields may contain line breaks, so a task that starts mid-file does not know whether it is inside quotes.
However, most lines end in the same quote state either way, and after the first such line the task can find record
boundaries on its own. The few unresolved (`LOOSE`) lines at block boundaries are reassembled afterwards.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.functions.csv_text import (
    FIELD_PATTERN,
    UNCLOSED_QUOTE_PATTERN,
    ends_in_quotes,
    field_count,
)
from shoptrail.sources.scratch import materialize

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = "header"
RECORD = "record"
FITTING = "fitting"
LOOSE = "loose"

_FIELD = re.compile(FIELD_PATTERN.encode())
_UNFINISHED = re.compile(UNCLOSED_QUOTE_PATTERN.encode())
_FRAGMENT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "block": pa.int64(),
        "position": pa.int64(),
        "kind": pa.string(),
        "record_text": pa.binary(),
        "header_width": pa.int32(),
    }
)


def _split_block(
    lines: Iterator[bytes], starts_file: bool
) -> Iterator[tuple[str, bytes, int | None]]:
    """Yield the kind and text of each fragment in a block, with the header's field count if it is known."""
    quote_states, header_width = {False} if starts_file else {False, True}, None
    for line in lines:
        if quote_states != {False}:
            quote_states = {
                bool(_UNFINISHED.fullmatch(b'"' * in_quotes + line))
                for in_quotes in quote_states
            }
            yield LOOSE, line, None
            continue
        record_lines = [line]
        has_open_quote = b'"' in line and _UNFINISHED.fullmatch(line)
        while has_open_quote and (line := next(lines, None)) is not None:
            record_lines.append(line)
            has_open_quote = _UNFINISHED.fullmatch(b'"' + line)
        if has_open_quote:
            yield LOOSE, b"\n".join(record_lines), None
        elif record := b"\n".join(record_lines).removesuffix(b"\r"):
            is_header = starts_file and header_width is None
            header_width = (
                len(_FIELD.findall(record + b",")) if is_header else header_width
            )
            yield HEADER if is_header else RECORD, record, header_width


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
    fragments = (
        (file_path, block, position, *fragment)
        for (file_path, block), group in groupby(lines, itemgetter(0, 1))
        for position, fragment in enumerate(
            _split_block(map(itemgetter(2), group), starts_file=block == 0)
        )
    )
    while chunk := list(islice(fragments, 4096)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_FRAGMENT_SCHEMA)


def _accumulate_quote_state(fragments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert `if_outside` and `if_inside` from per-fragment to cumulative quote states over `window`.

    The columns indicate whether the text ends inside quotes, given that it starts outside or inside them. Each
    fragment preserves the state, toggles it, or resets it to a fixed value, so the cumulative state follows from
    the last reset and the parity of the toggles since then.
    """
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    flipped = col("flipped")
    last_reset = last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(window)
    initial_states = {"if_outside": lit(False), "if_inside": lit(True)}
    parity_df = fragments.withColumn(
        "flipped", count_if(if_outside & ~if_inside).over(window) % 2 == 1
    )
    return parity_df.withColumns(
        {
            name: coalesce(last_reset, state) != flipped
            for name, state in initial_states.items()
        }
    )


def _assemble_records(unresolved_df: DataFrame) -> DataFrame:
    """Reassemble unresolved lines into numbered records.

    Each block is evaluated for both initial quote states, and the per-block summaries determine which one applies.
    """
    record_text = col("record_text")
    block_window = Window.partitionBy("file_path", "block").orderBy("position")
    file_window = Window.partitionBy("file_path").orderBy("block")
    end_states = {
        "if_outside": ends_in_quotes(record_text, False),
        "if_inside": ends_in_quotes(record_text, True),
    }
    lines = _accumulate_quote_state(unresolved_df.withColumns(end_states), block_window)

    def select_by_start_state(outside_col: str, inside_col: str) -> Column:
        return when(col("starts_inside"), col(inside_col)).otherwise(col(outside_col))

    block_summaries = lines.groupBy("file_path", "block").agg(
        *(max_by(state_col, "position").alias(state_col) for state_col in end_states),
        *(
            count_if(~col(state_col)).alias(f"records_{state_col}")
            for state_col in end_states
        ),
    )
    record_count = select_by_start_state("records_if_outside", "records_if_inside")
    ends_record = ~select_by_start_state("if_outside", "if_inside")
    blocks = (
        _accumulate_quote_state(block_summaries, file_window)
        .withColumn("starts_inside", lag("if_outside", default=False).over(file_window))
        .select(
            "file_path",
            "block",
            "starts_inside",
            (F.sum(record_count).over(file_window) - record_count).alias("earlier"),
        )
    )
    record_no = (
        col("earlier")
        + count_if(ends_record).over(block_window)
        - ends_record.cast("int")
    )
    full_text = array_join(
        sort_array(collect_list(struct("block", "position", record_text)))[
            "record_text"
        ],
        "\n",
    )
    return (
        lines.join(blocks, ["file_path", "block"])
        .withColumn("record_no", record_no)
        .groupBy("file_path", "record_no")
        .agg(regexp_replace(full_text, r"\r\z", "").alias("record_text"))
        .where(record_text != "")
    )


def scan_records(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: the `header` of each `file_path`, and the `record_text` of its non-empty data records.

    `fits` is true for records already known to have no more fields than their header. They are stored in a separate
    partition, which is pruned when searching for records with too many fields.
    """
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    lines = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    kind = col("kind")
    record_text = col("record_text")
    fragments = lines.mapInArrow(
        _split_blocks, from_arrow_schema(_FRAGMENT_SCHEMA)
    ).withColumn("record_text", record_text.cast("string"))
    fits_header = (kind == RECORD) & (col("header_width") >= field_count(record_text))
    fragments = materialize(
        fragments.withColumn("kind", when(fits_header, FITTING).otherwise(kind)),
        "csv-records",
        "kind",
    )

    headers = fragments.where(kind == HEADER).select(
        "file_path", record_text.alias("header")
    )
    records = fragments.where(kind.isin(RECORD, FITTING)).select(
        "file_path", record_text, (kind == FITTING).alias("fits")
    )
    unresolved_df = fragments.where(kind == LOOSE)
    if unresolved_df.isEmpty():
        return headers, records

    # If a header extends past the first block of its file, it is the first of the reassembled records.
    assembled_df = materialize(_assemble_records(unresolved_df), "csv-edges")
    header_keys = assembled_df.groupBy("file_path").agg(
        F.min("record_no").alias("record_no")
    )
    header_keys = header_keys.join(headers, "file_path", "left_anti")
    assembled_headers = assembled_df.join(
        header_keys, ["file_path", "record_no"], "left_semi"
    ).select("file_path", record_text)
    assembled_records = assembled_df.join(
        header_keys, ["file_path", "record_no"], "left_anti"
    ).select("file_path", record_text, lit(False))
    return headers.union(assembled_headers), records.union(assembled_records)
