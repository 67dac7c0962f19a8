"""Validate all constraints of the stored star schema. Loads run these checks before publishing.

An audit scans each table once and emits its key and foreign key values. A foreign key shares a *key space* with the
key it references, so one aggregation checks both: a value that occurs more than once as a key is a duplicate, and one
that is referenced but never occurs as a key is orphaned. Partial aggregation reduces hot keys before the shuffle.

That aggregation has a group for every key of every table. A load only needs to know whether any violation exists,
which bitmaps over the same key spaces determine exactly; it runs the full audit only to count the violating rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    expr,
    format_string,
    lit,
    posexplode,
)

from wardhouse.errors import IntegrityError, MissingTableError
from wardhouse.operators.bitmaps import bitmap_bit_mask, bitmap_word_index
from wardhouse.operators.joins import union_by_name
from wardhouse.operators.versions import IS_CURRENT
from wardhouse.schema.star import STAR_TABLES, UNKNOWN_KEY
from wardhouse.schema.table import Table, Tables

# Constraint types.
UNIQUE = "unique"
REQUIRED = "required"
FOREIGN_KEY = "foreign key"
AT_MOST_ONE_CURRENT = "at most one current version"
AT_LEAST_ONE_CURRENT = "at least one current version"


@dataclass(frozen=True)
class Constraint:
    """A constraint on a table's columns, applied to the rows matching the SQL predicate ``rows``."""

    kind: str
    table: Table
    columns: tuple[str, ...]
    rows: str = "true"


KeySpace = list[Constraint]
"""A unique key followed by the constraints that reference it, or a single not-null constraint, which emits only nulls."""


def exclude_unknown_member(star: Tables, table: Table) -> DataFrame:
    """Return a table without its Unknown member row, if it has one."""
    return star[table.name].filter(_known_member_predicate(table))


def verify_warehouse(star: Tables, table_defs: Sequence[Table] = STAR_TABLES) -> None:
    """Raise an ``IntegrityError`` if any constraint of the star tables is violated."""
    tables = _get_available_tables(star, table_defs)
    key_spaces = [
        space for space in _build_key_spaces(tables) if space[0].kind != REQUIRED
    ]
    violations = [
        _find_bitmap_violations(
            star,
            tables,
            [space for space in key_spaces if _is_numeric_key_space(space)],
        )
    ]
    violations += [
        _find_key_violations(star, space)
        for space in key_spaces
        if not _is_numeric_key_space(space)
    ]
    if union_by_name(df.select() for df in violations).count():
        raise_on_violations(audit_warehouse(star, table_defs))


def raise_on_violations(audit: DataFrame) -> None:
    """Raise an ``IntegrityError`` if the audit reports any violations."""
    constraint_name = format_string("%s(%s) %s", "table_name", "column_name", "kind")
    if violation_counts := dict(
        audit.filter("offending_rows > 0")
        .select(constraint_name, "offending_rows")
        .collect()
    ):
        raise IntegrityError(violation_counts)


def audit_warehouse(
    star: Tables, table_defs: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Check the unique keys, foreign keys, required columns and current versions of the available star tables.

    Returns:
        One row per constraint: ``table_name``, ``column_name``, ``kind``, and its ``checked_rows``, ``null_keys``,
        ``unknown_keys`` and ``offending_rows``.
    """
    tables = _get_available_tables(star, table_defs)
    key_spaces = _build_key_spaces(tables)
    positions = range(max(map(len, key_spaces)))
    value_counts = (
        union_by_name(
            _explode_constraint_values(star[table.name], table, key_spaces)
            for table in tables
        )
        .groupBy("space", "first", "second", "text")
        .agg(
            *(
                expr(f"count_if(place = {position}) AS rows_{position}")
                for position in positions
            )
        )
    )
    all_space_ids = value_counts.sparkSession.range(
        len(key_spaces), numPartitions=1
    ).selectExpr("int(id) AS space")
    return (
        union_by_name([value_counts, all_space_ids])
        .groupBy("space")
        .agg(array(*map(_count_constraint_values, positions)).alias("tallies"))
        .select(
            "tallies",
            posexplode(_constraint_labels(key_spaces)[col("space")]).alias(
                "place", "label"
            ),
        )
        .selectExpr("label.*", "inline(array(tallies[place]))")
        .withColumn(
            "offending_rows",
            expr(f"if(kind = '{REQUIRED}', checked_rows, offending_rows)"),
        )
    )


def _get_available_tables(star: Tables, table_defs: Sequence[Table]) -> list[Table]:
    tables = [table for table in table_defs if table.name in star]
    if not tables:
        raise MissingTableError("There is no warehouse table to check")
    return tables


def _known_member_predicate(table: Table) -> str:
    return (
        f"{table.id} IS DISTINCT FROM {UNKNOWN_KEY}"
        if table.has_surrogate_key
        else "true"
    )


def _build_key_spaces(tables: Sequence[Table]) -> list[KeySpace]:
    key_spaces = []
    for table in tables:
        is_known = _known_member_predicate(table)
        foreign_keys = [
            Constraint(FOREIGN_KEY, child, (column,))
            for child in tables
            for column, parent in child.references.items()
            if parent.name == table.name
        ]
        key_spaces.append([Constraint(UNIQUE, table, table.key), *foreign_keys])
        key_spaces += [
            [Constraint(UNIQUE, table, columns, is_known)] for columns in table.unique
        ]
        key_spaces += [
            [Constraint(REQUIRED, table, (name,), f"{is_known} AND {name} IS NULL")]
            for name in table.required
        ]
        if IS_CURRENT in table.columns:
            natural_key = table.patched_by
            unique_current = Constraint(
                AT_MOST_ONE_CURRENT, table, natural_key, f"{is_known} AND {IS_CURRENT}"
            )
            key_spaces.append(
                [
                    unique_current,
                    Constraint(AT_LEAST_ONE_CURRENT, table, natural_key, is_known),
                ]
            )
    return key_spaces


def _is_numeric_key_space(space: KeySpace) -> bool:
    return space[0].table.is_number(space[0].columns)


def _find_bitmap_violations(
    star: Tables, tables: Sequence[Table], key_spaces: list[KeySpace]
) -> DataFrame:
    """Return the bitmap words that contain a duplicate or orphaned numeric key.

    A null in a required column is encoded as a reference into an extra, empty key space, so it counts as orphaned.
    """

    def unpivot_keys(table: Table) -> DataFrame:
        null_predicate = (
            " OR ".join(f"{name} IS NULL" for name in table.required) or "false"
        )
        stack_rows = [
            f"if({_known_member_predicate(table)} AND ({null_predicate}), {len(key_spaces)}, NULL), false, 0L"
        ]
        stack_rows += [
            f"if({constraint.rows}, {space_id}, NULL), {position == 0}, bigint({constraint.columns[0]})"
            for space_id, space in enumerate(key_spaces)
            for position, constraint in enumerate(space)
            if constraint.table is table
        ]
        return star[table.name].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (space, holds, number)"
        )

    return (
        union_by_name(map(unpivot_keys, tables))
        .filter("space IS NOT NULL AND (holds OR number IS NOT NULL)")
        .select(
            "space",
            "holds",
            bitmap_word_index("number").alias("word"),
            bitmap_bit_mask("number").alias("bit"),
        )
        .groupBy("space", "word")
        .agg(
            count_if("holds").alias("holders"),
            expr("bit_or(if(holds, bit, 0)) AS held"),
            bit_or("bit").alias("named"),
        )
        .filter("holders > bit_count(held) OR named <> held")
    )


def _find_key_violations(star: Tables, space: KeySpace) -> DataFrame:
    """Return the duplicate or orphaned values of a string or composite key.

    Nearly all values are distinct, so they are repartitioned first: partial aggregation would not reduce the shuffle.
    """
    key = space[0]
    key_values = union_by_name(
        star[constraint.table.name]
        .filter(constraint.rows)
        .select(*constraint.columns, lit(constraint is key))
        .toDF(*key.columns, "holds")
        for constraint in space
    )
    grouped = key_values.repartition(*key.columns).groupBy(*key.columns)
    return grouped.agg(count_if("holds").alias("holders")).filter("holders <> 1")


def _explode_constraint_values(
    df: DataFrame, table: Table, key_spaces: list[KeySpace]
) -> DataFrame:
    """Emit one row per input row and applicable constraint, with its key ``space`` and position (``place``)."""
    stack_rows = [
        f"{constraint.rows}, {space_id}, {position}, {_key_parts(constraint)}"
        for space_id, space in enumerate(key_spaces)
        for position, constraint in enumerate(space)
        if constraint.table is table
    ]
    unpivoted = df.selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
    return unpivoted.toDF(
        "applies", "space", "place", "first", "second", "text"
    ).filter("applies")


def _key_parts(constraint: Constraint) -> str:
    """Build SQL that encodes a key as two bigints and a string, which covers every key in the star schema."""
    dtypes = {name: constraint.table.types[name] for name in constraint.columns}
    numeric_exprs = [
        f"unix_date({name})" if dtype == "date" else name
        for name, dtype in dtypes.items()
        if dtype != "string"
    ]
    first, second, *_ = *numeric_exprs, "NULL", "NULL"
    string_expr = next(
        (name for name, dtype in dtypes.items() if dtype == "string"), "NULL"
    )
    return f"bigint({first}), bigint({second}), string({string_expr})"


def _count_constraint_values(place: int) -> Column:
    """Aggregate the audit counts for the constraint at position ``place`` in a key space; 0 is the unique key."""
    predicates = {
        "checked_rows": "true",
        "null_keys": "first IS NULL AND text IS NULL",
        "unknown_keys": f"first = {UNKNOWN_KEY}",
        "offending_rows": (
            "rows_0 > 1" if place == 0 else "rows_0 = 0 AND first IS NOT NULL"
        ),
    }
    sums = (
        f"coalesce(sum(if({predicate}, rows_{place}, 0)), 0) AS {name}"
        for name, predicate in predicates.items()
    )
    return expr(f"struct({', '.join(sums)})")


def _constraint_labels(key_spaces: list[KeySpace]) -> Column:
    """Build a nested array of constraint labels, indexed by key space and position."""

    def build_label(constraint: Constraint) -> str:
        columns = ", ".join(constraint.columns)
        return f"struct('{constraint.table.name}' AS table_name, '{columns}' AS column_name, '{constraint.kind}' AS kind)"

    label_arrays = (
        f"array({', '.join(map(build_label, space))})" for space in key_spaces
    )
    return expr(f"array({', '.join(label_arrays)})")
