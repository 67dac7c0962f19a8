"""Register production and warehouse tables as ``production.NAME`` and ``star_schema.NAME`` to query them together.

They are registered as external tables in the session catalog, so no metastore is required. Each entry reflects the
files at registration time, so register the tables again after a load.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from wardhouse.errors import TableNameConflictError
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import create_scratch_folder, session_folder
from wardhouse.schema.production import PRODUCTION_TABLES
from wardhouse.schema.table import Table
from wardhouse.sources.extract import table_path
from wardhouse.sources.store import Snapshot

PRODUCTION = "production"
STAR_SCHEMA = "star_schema"

_OWNERSHIP_MARKER = "Registered by wardhouse"


def register_delivery(
    spark: SparkSession, folder: str, schema: str = PRODUCTION
) -> None:
    """Register a delivery's production tables in the catalog."""
    for table in PRODUCTION_TABLES:
        _register_table(
            spark, schema, table, Folder(spark, table_path(folder, table)).path
        )


def register_snapshot(
    snapshot: Snapshot, tables: Iterable[Table], schema: str = STAR_SCHEMA
) -> None:
    """Register a snapshot's tables. Those with patches or multiple folders are first compacted into scratch space."""
    for table in tables:
        stored_table = snapshot.stored[table.name]
        if stored_table.patches or len(stored_table.folders) > 1:
            compacted_path = (
                create_scratch_folder(snapshot.spark, table.name).child("rows").path
            )
            snapshot[table.name].write.parquet(compacted_path)
            _register_table(snapshot.spark, schema, table, compacted_path)
        else:
            _register_table(
                snapshot.spark,
                schema,
                table,
                snapshot.store.locate(stored_table.folders[0]),
                table.layout.folders_by,
            )


def _register_table(
    spark: SparkSession,
    schema: str,
    table: Table,
    path: str,
    partition_by: str | None = None,
) -> None:
    qualified_name = f"{schema}.{table.name}"
    database_path = session_folder(spark).child(schema).path
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION {{home}}", home=database_path
    )
    if spark.catalog.tableExists(qualified_name):
        existing = spark.catalog.getTable(qualified_name)
        if (existing.tableType, existing.description) != (
            "EXTERNAL",
            _OWNERSHIP_MARKER,
        ):
            raise TableNameConflictError(
                f"The catalog has another table called {qualified_name}"
            )
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE {qualified_name}")
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    create_sql = f"CREATE TABLE {qualified_name} ({table.ddl}) USING parquet {partition_clause} COMMENT '{_OWNERSHIP_MARKER}'"
    spark.sql(f"{create_sql} LOCATION {{path}}", path=path)
    if partition_by:
        spark.catalog.recoverPartitions(qualified_name)
