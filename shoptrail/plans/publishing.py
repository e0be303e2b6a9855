"""Publish warehouse tables as views in the Spark catalog. With a metastore, the views persist across sessions."""

from collections.abc import Sequence

from shoptrail.plans.warehouse import Warehouse
from shoptrail.sources import storage
from shoptrail.sources.tables import ChangelogTable, Table

PUBLISHED_TABLES = ("staging", "sessions", "attribution", "health")


def _build_snapshot_sql(table: Table, external_table: str) -> str:
    """Build the SQL equivalent of `table.read()` against an external table over all commit directories."""
    commit_list = ", ".join(f"'{commit.name}'" for commit in table.live_commits())
    from_clause = f"{external_table} WHERE commit IN ({commit_list})"
    if not isinstance(table, ChangelogTable):
        return f"SELECT {', '.join(table.schema.names)} FROM {from_clause}"
    column_list = ", ".join(table.names)
    net_counts_sql = f"SELECT {column_list}, int(sum(copies)) AS copies FROM {from_clause} GROUP BY {column_list}"
    return f"SELECT {column_list} FROM ({net_counts_sql}) LATERAL VIEW explode(array_repeat(0, copies)) repeated"


def publish_views(
    warehouse: Warehouse, database: str, table_names: Sequence[str] = PUBLISHED_TABLES
) -> None:
    """Publish each table's current snapshot as the view `<database>.<name>`, so readers never see a partial run."""
    spark = warehouse.spark
    database_location = storage.qualify_path(spark, f"{warehouse.root}/catalog")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
        folder=database_location,
    )
    for name in table_names:
        table = getattr(warehouse, name)
        external_table = f"`{database}`.{name}_commits"
        table.create()
        spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {external_table} ({table.schema.toDDL()}, commit STRING) USING parquet "
            f"PARTITIONED BY ({', '.join(['commit', *table.partition_by])}) LOCATION {{folder}}",
            folder=storage.qualify_path(spark, table.path),
        )
        spark.catalog.recoverPartitions(external_table)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS {_build_snapshot_sql(table, external_table)}"
        )
