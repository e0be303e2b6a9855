"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
COUNT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 4)
MONEY_SUM = DecimalType(28, 4)


def columns(*base_fields: StructField, **added: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by one field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in added.items()),
        ]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


EVENT_CONTENT_SCHEMA = columns(
    client_id=STRING,
    page_url=STRING,
    referrer=STRING,
    ts=TIMESTAMP,
    event_name=STRING,
    event_data=STRING,
    user_agent=STRING,
    clientid=STRING,
)
EVENT_SCHEMA = columns(*columns(pkey=STRING), *EVENT_CONTENT_SCHEMA)
RECEIVED_EVENTS_SCHEMA = columns(*EVENT_SCHEMA, loaded_at=TIMESTAMP)
REJECTED_EVENTS_SCHEMA = columns(*RECEIVED_EVENTS_SCHEMA, reason=STRING)
REJECTED_LANDING_SCHEMA = columns(*EVENT_SCHEMA, reason=STRING)
QUARANTINED_EVENTS_SCHEMA = columns(*RECEIVED_EVENTS_SCHEMA, reasons=STRING)
DEDUPLICATED_EVENTS_SCHEMA = columns(*RECEIVED_EVENTS_SCHEMA, copies=COUNT)
DATED_EVENTS_SCHEMA = columns(*EVENT_SCHEMA, event_date=DATE)
DELIVERED_EVENTS_SCHEMA = columns(*DATED_EVENTS_SCHEMA, delivery=IntegerType())
CLEAN_EVENTS_SCHEMA = columns(*RECEIVED_EVENTS_SCHEMA, event_date=DATE)
REMOVED_EVENTS_SCHEMA = columns(*CLEAN_EVENTS_SCHEMA, gate=STRING, reason=STRING)
KEYED_EVENTS_SCHEMA = columns(*DATED_EVENTS_SCHEMA, occurrence=COUNT)
LOADED_EVENTS_SCHEMA = columns(*KEYED_EVENTS_SCHEMA, loaded_at=TIMESTAMP)
EXTRACT_EVENTS_SCHEMA = columns(
    *columns(file_path=STRING), *EVENT_CONTENT_SCHEMA, event_date=DATE
)

LANDED_EVENTS_SCHEMA = columns(
    **{("ts_text" if name == "ts" else name): STRING for name in EVENT_SCHEMA.names}
)
EXTRACT_RECORDS_SCHEMA = columns(
    file_path=STRING, file_date=DATE, record_no=COUNT, record_text=STRING
)
DELIVERED_FILES_SCHEMA = columns(uri=STRING)
FEED_FILES_SCHEMA = columns(uri=STRING, size=COUNT, modified=TIMESTAMP)
LONG_RECORDS_SCHEMA = columns(file_path=STRING, record_text=STRING)

FINDINGS_SCHEMA = columns(check_type=STRING, issue_description=STRING, details=STRING)

STAGED_EVENTS_SCHEMA = columns(
    unified_client=STRING,
    pkey=STRING,
    ts=TIMESTAMP,
    event_name=STRING,
    event_data=STRING,
    user_agent=STRING,
    event_date=DATE,
    channel=STRING,
    device=STRING,
    revenue=MONEY,
)
STORED_STAGING_SCHEMA = columns(*STAGED_EVENTS_SCHEMA, loaded_at=TIMESTAMP)

SESSIONS_SCHEMA = columns(
    unified_client=STRING,
    session_id=COUNT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    page_views=COUNT,
    add_to_carts=COUNT,
    checkouts_started=COUNT,
    purchases=COUNT,
    session_revenue=MONEY_SUM,
    first_channel=STRING,
    last_channel=STRING,
    device=STRING,
)
STORED_SESSIONS_SCHEMA = columns(*SESSIONS_SCHEMA, last_updated_date=DATE)

ATTRIBUTION_SCHEMA = columns(
    transaction_id=STRING,
    revenue=MONEY,
    first_click_channel=STRING,
    last_click_channel=STRING,
    purchase_date=DATE,
)
STORED_ATTRIBUTION_SCHEMA = columns(*ATTRIBUTION_SCHEMA, last_updated_date=DATE)

HEALTH_LOG_SCHEMA = columns(
    monitor_date=DATE,
    daily_revenue=MONEY_SUM,
    purchase_count=COUNT,
    raw_event_count=COUNT,
    max_timestamp=TIMESTAMP,
    data_age_hours=DOUBLE,
    raw_revenue_sum=MONEY_SUM,
    reconciliation_diff=MONEY_SUM,
    bot_event_count=COUNT,
    bot_percentage=DOUBLE,
)
DASHBOARD_SCHEMA = drop_fields(
    HEALTH_LOG_SCHEMA, "max_timestamp", "raw_revenue_sum", "bot_event_count"
)
RUN_PREVIEWS_SCHEMA = columns(run_date=DATE, stale_sessions=COUNT)
RUN_REPORTS_SCHEMA = columns(
    *columns(run_date=DATE),
    *DASHBOARD_SCHEMA,
    stale_sessions=COUNT,
    staged_rows=COUNT,
    session_rows=COUNT,
    attribution_rows=COUNT,
)

PERSONS_SCHEMA = columns(unified_client=STRING, person_id=STRING, person_size=COUNT)
CLIENT_SKETCHES_SCHEMA = columns(
    event_date=DATE, channel=STRING, events=COUNT, sketch=BinaryType()
)
