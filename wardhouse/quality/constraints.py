"""Find rows that violate declared constraints.

A database rejects such rows one at a time. These functions take any tables with their definitions and return all
violations at once; valid tables produce an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, get, isnotnull, length, lit

from wardhouse.operators.joins import union_by_name
from wardhouse.schema.table import Table, Tables


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint on ``columns``, checked against ``rows`` from ``table``."""

    table: Table
    rows: DataFrame
    columns: tuple[str, ...]

    @property
    def slots(self) -> list[str]:
        """Column aliases based only on position and type, so that different keys can share columns in a union."""
        return [
            f"part{position}_{self.table.types[name]}"
            for position, name in enumerate(self.columns)
        ]


def get_unique_keys(tables: Tables, table_defs: Iterable[Table]) -> list[UniqueKey]:
    """Return the primary and unique keys of the given table definitions."""
    return [
        UniqueKey(table, tables[table.name], key)
        for table in table_defs
        for key in (table.key, *table.unique)
    ]


def find_duplicate_keys(keys: Sequence[UniqueKey]) -> DataFrame:
    """Return one row per duplicate key value. Rows with a null in the key are skipped.

    All keys go through a single aggregation in their native types; only the duplicates are cast to strings.

    Returns:
        ``table_name``, ``key_columns`` and ``key_value`` (both comma-separated), ``row_count``, and the minimum
        and maximum id of those rows as ``first_row_id`` and ``last_row_id``.
    """
    key_values = union_by_name(
        key.rows.dropna(subset=key.columns).selectExpr(
            f"{key_index} AS rule",
            f"CAST({key.table.id} AS bigint) AS row_id",
            *(
                f"{name} AS {slot}"
                for name, slot in zip(key.columns, key.slots, strict=True)
            ),
        )
        for key_index, key in enumerate(keys)
    )
    slots = sorted({slot for key in keys for slot in key.slots})
    key_counts = key_values.groupBy("rule", *slots).agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    return key_counts.filter(col("row_count") > 1).select(
        get(lit([key.table.name for key in keys]), "rule").alias("table_name"),
        get(lit([",".join(key.columns) for key in keys]), "rule").alias("key_columns"),
        concat_ws(",", *(col(slot).cast("string") for slot in slots)).alias(
            "key_value"
        ),
        "row_count",
        "first_row_id",
        "last_row_id",
    )


def find_null_violations(tables: Tables, table_defs: Iterable[Table]) -> DataFrame:
    """Return ``table_name``, ``column_name`` and ``row_id`` for each null in a required column."""
    return union_by_name(
        _find_column_violations(
            tables, table, {name: f"{name} IS NULL" for name in table.required}
        ).drop("value")
        for table in table_defs
        if table.required
    )


def find_length_violations(tables: Tables, table_defs: Iterable[Table]) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``row_id`` and ``text_length`` for each string over its length limit."""

    def length_predicates(table: Table) -> dict[str, str]:
        return {
            name: f"length({name}) > {limit}"
            for name, limit in table.text_limits.items()
        }

    violations = union_by_name(
        _find_column_violations(tables, table, length_predicates(table))
        for table in table_defs
        if table.text_limits
    )
    return violations.withColumn("text_length", length("value")).drop("value")


def find_foreign_key_violations(
    tables: Tables, table_defs: Iterable[Table]
) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``row_id``, ``missing_id`` and ``parent_table`` for each orphaned key."""

    def find_orphans(table: Table, column: str, parent: Table) -> DataFrame:
        children = (
            tables[table.name]
            .filter(isnotnull(column))
            .select(
                lit(table.name).alias("table_name"),
                lit(column).alias("column_name"),
                col(table.id).alias("row_id"),
                col(column).alias("missing_id"),
                lit(parent.name).alias("parent_table"),
            )
        )
        parent_ids = tables[parent.name].select(col(parent.id).alias("parent_id"))
        return children.join(
            parent_ids, col("missing_id") == col("parent_id"), "left_anti"
        )

    return union_by_name(
        find_orphans(table, column, parent)
        for table in table_defs
        for column, parent in table.references.items()
    )


def _find_column_violations(
    tables: Tables, table: Table, predicates: dict[str, str]
) -> DataFrame:
    """Return one row per value that matches its column's SQL predicate, using a single filtered scan."""
    stack_args = ", ".join(
        f"{predicate}, '{name}', string({name})"
        for name, predicate in predicates.items()
    )
    return (
        tables[table.name]
        .filter(" OR ".join(predicates.values()))
        .selectExpr(
            f"{table.id} AS row_id",
            f"stack({len(predicates)}, {stack_args}) AS (offends, column_name, value)",
        )
        .filter("offends")
        .selectExpr(f"'{table.name}' AS table_name", "column_name", "row_id", "value")
    )
