"""Convert raw text records to typed events with a primary key, and audit their source files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    to_date,
    to_json,
    unix_micros,
    when,
)

from shoptrail.functions.csv_text import field_count, split_fields
from shoptrail.functions.times import parse_timestamp
from shoptrail.operators.keys import (
    expand_copies,
    first_per_key,
    join_lookup,
    split_duplicate_candidates,
)
from shoptrail.schemas import EVENT_CONTENT_SCHEMA, KEYED_EVENTS_SCHEMA
from shoptrail.sources.scratch import materialize

# CSV headers for the event text columns, and for the primary key in files that have one.
CSV_HEADER_BY_COLUMN = {
    "client_id": "client_id",
    "page_url": "page_url",
    "referrer": "referrer",
    "ts_text": "timestamp",
    "event_name": "event_name",
    "event_data": "event_data",
    "user_agent": "user_agent",
    "clientid": "clientId",
}
KEY_HEADER = "Pkey"

# Sort orders for deduplication: the first row for each key is kept.
EVENT_TIME_ORDER = (
    "ts",
    "client_id",
    "page_url",
    "referrer",
    "event_name",
    "event_data",
    "user_agent",
    "clientid",
)
ARRIVAL_ORDER = ("loaded_at", *EVENT_TIME_ORDER)


def event_text_columns(records: DataFrame, absent: str | None = None) -> list[Column]:
    """Map CSV headers to the event text columns, filling missing columns with `absent`."""
    available_headers = set(records.columns)
    return [
        (
            col(header) if header in available_headers else lit(absent).cast("string")
        ).alias(name)
        for name, header in CSV_HEADER_BY_COLUMN.items()
    ]


def landed_events(landing: DataFrame) -> DataFrame:
    """Select the key and event columns from a landing table whose CSV files supply the primary key."""
    key = col(KEY_HEADER) if KEY_HEADER in landing.columns else lit("")
    return landing.select(key.alias("pkey"), *event_text_columns(landing, absent=""))


def typed_events(raw_events: DataFrame) -> DataFrame:
    """Convert empty event fields to null and parse `ts_text` into `ts` and `event_date` (null if unparseable)."""
    fields = [
        name
        for name in raw_events.columns
        if name in CSV_HEADER_BY_COLUMN or name == "pkey"
    ]
    return (
        raw_events.withColumns(
            {name: when(col(name) != "", col(name)) for name in fields}
        )
        .withColumn("ts", parse_timestamp(col("ts_text")))
        .withColumn("event_date", to_date("ts"))
        .drop("ts_text")
    )


def assign_keys(
    events: DataFrame, existing_events: DataFrame | None = None
) -> DataFrame:
    """Generate a surrogate `pkey` from each event's content hash and its `occurrence` among identical events.

    This preserves duplicates for the validator to count and makes keys independent of file names and order.
    Occurrence numbers continue from those already in `existing_events`.
    """
    content_cols = [
        unix_micros(name).cast("string") if name == "ts" else name
        for name in EVENT_CONTENT_SCHEMA.names
    ]
    digest = substring(sha2(to_json(array(*content_cols)), 256), 1, 32)
    content_counts = events.groupBy(*EVENT_CONTENT_SCHEMA.names).agg(
        count("*").alias("copies")
    )
    numbered = expand_copies(content_counts.withColumn("digest", digest))
    if existing_events is not None:
        existing_counts = existing_events.groupBy(
            substring_index("pkey", "-", 1).alias("digest")
        ).count()
        numbered = join_lookup(numbered, existing_counts, ["digest"], "left")
        numbered = numbered.withColumn(
            "occurrence", col("occurrence") + coalesce("count", lit(0))
        )
    keyed = numbered.withColumns(
        {"pkey": concat_ws("-", "digest", "occurrence"), "event_date": to_date("ts")}
    )
    return keyed.select(*KEYED_EVENTS_SCHEMA.names)


def deduplicate_by_key(
    events: DataFrame, order_by: Sequence[str], mark: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the first row per non-null `pkey` by `order_by`, and the rejected rows with their `reason`.

    The reason is `null_key`, `repeat` (same content as the accepted row) or `conflict`. After a key-only scan,
    each of the two results reads the events once. `mark` is passed to `split_duplicate_candidates`.
    """
    columns = ("pkey", *order_by)
    unique_rows, candidates = split_duplicate_candidates(
        events, ["pkey"], also=isnull("pkey"), mark=mark
    )
    variants = materialize(candidates.groupBy(*columns).count(), "contested-rows")
    first_rows = first_per_key(
        variants.filter(isnotnull("pkey")), ["pkey"], order_by
    ).drop("copies")

    first_row = col("winner")
    is_first_row = struct(*order_by).eqNullSafe(first_row)
    same_content = struct(*EVENT_CONTENT_SCHEMA.names) == struct(
        *(first_row[name] for name in EVENT_CONTENT_SCHEMA.names)
    )
    rejected = join_lookup(
        variants,
        first_rows.select("pkey", struct(*order_by).alias("winner")),
        ["pkey"],
        "left",
    ).select(
        *columns,
        when(isnull("pkey"), "null_key")
        .when(same_content, "repeat")
        .otherwise("conflict")
        .alias("reason"),
        (col("count") - is_first_row.cast("int")).alias("copies"),
    )
    accepted = (
        unique_rows.filter(isnotnull("pkey")).select(*columns).unionByName(first_rows)
    )
    return accepted, expand_copies(rejected).drop("occurrence")


def detect_header_drift(records: DataFrame) -> DataFrame:
    """Compare each archived file's header with the previous one in its folder, and count short and long records."""
    record_text = col("record_text")
    num_fields = col("fields")
    by_field_count = records.groupBy(
        "file_path", when(record_text != "", field_count(record_text)).alias("fields")
    ).agg(
        count("*").alias("count"),
        F.min(struct("record_no", "file_date", record_text)).alias("first"),
    )
    data_record_count = col("count") - (col("first") == col("header")).cast("int")
    expected_fields = field_count(col("header.record_text"))

    def count_records(condition: Column) -> Column:
        return F.sum(when(condition, data_record_count).otherwise(0))

    file_stats = (
        by_field_count.withColumn(
            "header", F.min("first").over(Window.partitionBy("file_path"))
        )
        .groupBy("file_path", "header")
        .agg(
            count_records(num_fields.isNotNull()).alias("records"),
            count_records(num_fields < expected_fields).alias("short_records"),
            count_records(num_fields > expected_fields).alias("long_records"),
        )
    )
    current_cols = col("names")
    previous_cols = col("previous")
    folder = regexp_extract("file_path", "(?s).*/", 0)
    folder_window = Window.partitionBy(folder).orderBy("header.file_date", "file_path")
    return (
        file_stats.withColumn("names", split_fields(col("header.record_text")))
        .withColumn("previous", lag(current_cols).over(folder_window))
        .select(
            "file_path",
            "header.file_date",
            array_join(
                array_sort(array_except(current_cols, previous_cols)), ","
            ).alias("added_columns"),
            array_join(
                array_sort(array_except(previous_cols, current_cols)), ","
            ).alias("dropped_columns"),
            (
                array_intersect(current_cols, previous_cols)
                != array_intersect(previous_cols, current_cols)
            ).alias("reordered"),
            "records",
            "short_records",
            "long_records",
        )
    )
