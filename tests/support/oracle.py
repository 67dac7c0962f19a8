"""Comparing results with SQL that DuckDB runs over the same files."""

from collections.abc import Callable

import duckdb
from pyspark.sql import DataFrame

from tests.support.rows import INPUT_TABLES
from wardhouse.definitions import get_reference_sql

SURROGATE_COLUMNS = {
    "encounter_key",
    "assigned_key",
    "first_load_key",
    *(
        f"{name}_key"
        for name in ("patient", "provider", "specialty", "department", "encounter_type")
    ),
    *(f"{name}_key" for name in ("diagnosis", "procedure")),
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process database with a view of each delivered table."""
    database = duckdb.connect()
    for table in INPUT_TABLES:
        database.sql(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{folder}/{table.name}.parquet'"
        )
    return database


def assert_matches_reference_sql(result: DataFrame, job: Callable, folder: str) -> None:
    """The result has the columns, types and rows that the job's SQL gives, apart from surrogate keys."""
    database = connect(folder)
    database.register("result", result.drop(*SURROGATE_COLUMNS).toArrow())
    database.sql(f"CREATE TABLE defined AS {get_reference_sql(job)}")
    actual = database.sql("FROM result")
    expected = database.sql("FROM defined")
    types = dict(zip(expected.columns, map(str, expected.types), strict=True))
    assert list(zip(actual.columns, map(str, actual.types), strict=True)) == list(
        types.items()
    )

    columns = ", ".join(
        f'round("{name}", 9)' if kind == "DOUBLE" else f'"{name}"'
        for name, kind in types.items()
    )
    unexpected = database.sql(
        f"SELECT {columns} FROM result EXCEPT ALL SELECT {columns} FROM defined"
    ).fetchall()
    missing = database.sql(
        f"SELECT {columns} FROM defined EXCEPT ALL SELECT {columns} FROM result"
    ).fetchall()
    assert (unexpected, missing) == ([], [])
