"""Helpers that convert Python tuples to DataFrames and Parquet input files, and collect results as tuples."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardhouse.schema.production import CHANGE_FEED, DUMP_LINES, PRODUCTION_TABLES
from wardhouse.schema.table import Table, Tables

RowsByTable = dict[str, list[tuple]]
"""Row tuples in schema column order, keyed by table name. Dates, timestamps and decimals may be given as strings."""

INPUT_TABLES = (*PRODUCTION_TABLES, CHANGE_FEED, DUMP_LINES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(12,2)": Decimal,
}


def create_arrow_table(types: dict[str, str], rows: Iterable[tuple]) -> pa.Table:
    columns = {name: [] for name in types}
    for row in rows:
        for (name, dtype), value in zip(types.items(), row, strict=True):
            columns[name].append(
                _PARSERS[dtype](value)
                if isinstance(value, str) and dtype in _PARSERS
                else value
            )
    return pa.table(
        columns, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    )


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using a table definition or a DDL string such as ``"id bigint, name string"``."""
    ddl = schema.ddl if isinstance(schema, Table) else schema
    types = dict(column.split() for column in ddl.split(", "))
    return spark.createDataFrame(create_arrow_table(types, rows), ddl)


def production(spark: SparkSession, rows_by_table: RowsByTable) -> Tables:
    """Create DataFrames for the ten production tables. Tables missing from ``rows_by_table`` are empty."""
    return {
        table.name: create_df(spark, table, rows_by_table.get(table.name, []))
        for table in PRODUCTION_TABLES
    }


def make_change_row(
    change_id: int,
    table: Table,
    update_date: str | datetime,
    load_date: str | date,
    row: Sequence,
) -> tuple:
    """Build a change feed row."""
    values = {
        "change_id": change_id,
        "source_table": table.name,
        "update_date": update_date,
        "load_date": load_date,
    }
    values |= dict(zip(table.columns, row, strict=True))
    return tuple(values.get(name) for name in CHANGE_FEED.columns)


def write_input_tables(input_dir: Path, rows_by_table: RowsByTable) -> str:
    """Write each input table as a single Parquet file and return the directory path."""
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table.types, rows_by_table.get(table.name, [])),
            input_dir / f"{table.name}.parquet",
        )
    return str(input_dir)


def append_stream_file(input_dir: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Append a Parquet part file to a streaming source table."""
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table.types, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset for comparisons that ignore order but count duplicates."""
    return Counter(
        collect_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows
    )
