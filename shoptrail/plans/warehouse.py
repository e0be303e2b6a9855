"""Definitions of the warehouse tables that the jobs maintain."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.tables import ChangelogTable, Table


class Warehouse:
    """Registry of tables, each stored at `<root>/<name>` unless `locations` overrides its path.

    Tables are created lazily on first write. If `root` is omitted, a new scratch directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **locations: str):
        def define_table(
            name: str,
            schema: StructType | None,
            *partition_by: str,
            table_cls: type[Table] = Table,
        ) -> Table:
            return table_cls(
                spark, locations.pop(name, f"{self.root}/{name}"), schema, partition_by
            )

        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

        # Loaded from CSV extracts.
        self.landing = define_table("landing", None)
        self.long_records = define_table("long_records", schemas.LONG_RECORDS_SCHEMA)
        self.long_landing_records = define_table(
            "long_landing_records", schemas.LONG_RECORDS_SCHEMA
        )
        self.delivered_files = define_table(
            "delivered_files", schemas.DELIVERED_FILES_SCHEMA
        )
        self.events = define_table("events", schemas.LOADED_EVENTS_SCHEMA, "event_date")
        self.filed_events = define_table(
            "filed_events", schemas.EXTRACT_EVENTS_SCHEMA, "event_date"
        )

        # Loaded from untyped landing data that already has a primary key.
        self.typed_events = define_table(
            "typed_events", schemas.DATED_EVENTS_SCHEMA, "event_date"
        )
        self.rejected_landing = define_table(
            "rejected_landing", schemas.REJECTED_LANDING_SCHEMA
        )

        # Loaded from incremental CSV deliveries that already have a primary key.
        self.delivered_text = define_table("delivered_text", None)
        self.delivered_events = define_table(
            "delivered_events", schemas.DELIVERED_EVENTS_SCHEMA, "event_date"
        )
        self.rejected_deliveries = define_table(
            "rejected_deliveries", schemas.REJECTED_LANDING_SCHEMA
        )

        # All received events, and the outputs of primary key checks, row-level validation and content deduplication.
        self.received = define_table("received", schemas.RECEIVED_EVENTS_SCHEMA)
        self.admitted = define_table("admitted", schemas.RECEIVED_EVENTS_SCHEMA)
        self.rejected = define_table("rejected", schemas.REJECTED_EVENTS_SCHEMA)
        self.clean = define_table("clean", schemas.RECEIVED_EVENTS_SCHEMA)
        self.quarantine = define_table("quarantine", schemas.QUARANTINED_EVENTS_SCHEMA)
        self.deduplicated = define_table(
            "deduplicated", schemas.DEDUPLICATED_EVENTS_SCHEMA
        )

        # Outputs of the daily job.
        self.findings = define_table("findings", schemas.FINDINGS_SCHEMA)
        self.staging = define_table(
            "staging", schemas.STORED_STAGING_SCHEMA, "event_date"
        )
        self.sessions = define_table(
            "sessions",
            schemas.STORED_SESSIONS_SCHEMA,
            "last_updated_date",
            table_cls=ChangelogTable,
        )
        self.attribution = define_table(
            "attribution",
            schemas.STORED_ATTRIBUTION_SCHEMA,
            "purchase_date",
            table_cls=ChangelogTable,
        )
        self.health = define_table("health", schemas.HEALTH_LOG_SCHEMA)
        self.dashboard = define_table("dashboard", schemas.DASHBOARD_SCHEMA)
        self.run_previews = define_table("run_previews", schemas.RUN_PREVIEWS_SCHEMA)
        self.run_reports = define_table("run_reports", schemas.RUN_REPORTS_SCHEMA)

        # Events that pass all quality checks, events that fail, and the marts built from the clean events.
        self.mart_events = define_table(
            "mart_events", schemas.CLEAN_EVENTS_SCHEMA, "event_date"
        )
        self.removed_events = define_table(
            "removed_events", schemas.REMOVED_EVENTS_SCHEMA
        )
        self.mart_sessions = define_table("mart_sessions", schemas.SESSIONS_SCHEMA)
        self.mart_attribution = define_table(
            "mart_attribution", schemas.ATTRIBUTION_SCHEMA, "purchase_date"
        )

        # Rebuilt from the full event history.
        self.rebuilt_sessions = define_table(
            "rebuilt_sessions", schemas.SESSIONS_SCHEMA
        )
        self.rebuilt_attribution = define_table(
            "rebuilt_attribution", schemas.ATTRIBUTION_SCHEMA, "purchase_date"
        )
        self.persons = define_table("persons", schemas.PERSONS_SCHEMA)
        self.client_sketches = define_table(
            "client_sketches", schemas.CLIENT_SKETCHES_SCHEMA
        )
        if locations:
            raise ValueError(f"there are no tables named {sorted(locations)}")
