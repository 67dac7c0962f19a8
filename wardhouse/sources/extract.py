"""Read source tables from a delivery: a folder containing one ``<table>.parquet`` file or subfolder per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.errors import SchemaMismatchError
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.schema.production import CHANGE_FEED, PRODUCTION_TABLES
from wardhouse.schema.table import Table, Tables


class ProductionTables(Mapping[str, DataFrame]):
    """The ten production tables, loaded lazily so that a job reads only the tables it needs."""

    def __init__(self, open_table: Callable[[Table], DataFrame]) -> None:
        self._open_table = open_table
        self._declared = {table.name: table for table in PRODUCTION_TABLES}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(self._declared[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._declared)

    def __len__(self) -> int:
        return len(self._declared)


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table within a delivery folder."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a source table using its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def read_extract(spark: SparkSession, folder: str) -> Tables:
    """Read the full extract of the production database using the declared schemas."""
    return ProductionTables(partial(read_table, spark, folder))


def read_verified_extract(spark: SparkSession, folder: str) -> Tables:
    """Like ``read_extract``, but validate the file schemas first. Intended for jobs that persist data."""
    verify_schemas(spark, folder, PRODUCTION_TABLES)
    return read_extract(spark, folder)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of changes captured after the extract."""
    return read_table(spark, folder, CHANGE_FEED)


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a source table as a file stream using its declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{table.name}}}.parquet")


def verify_schemas(spark: SparkSession, folder: str, tables: Iterable[Table]) -> None:
    """Validate file schemas against the declared schemas; otherwise a missing column would be read as nulls.

    Raises:
        SchemaMismatchError: lists every column that is missing or has the wrong type. Extra columns are ignored.
    """

    def find_mismatches(table: Table) -> list[str]:
        actual_types = dict(spark.read.parquet(table_path(folder, table)).dtypes)
        return [
            f"{table.name}.{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in table.types.items()
            if actual_types.get(name) != expected_type
        ]

    errors_per_table = run_in_parallel(
        spark, (partial(find_mismatches, table) for table in tables)
    )
    if errors := [error for table_errors in errors_per_table for error in table_errors]:
        raise SchemaMismatchError("; ".join(errors))
