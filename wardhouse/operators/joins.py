"""Skew-tolerant joins, and semi-join and anti-join filters against a table of keys.

Nothing here forces a broadcast. Spark broadcasts a side when its size is under the session's threshold and
shuffles it otherwise.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be arbitrarily skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides come directly
    from a shuffle and nothing downstream reuses the join's partitioning. A ``lookup_df`` that was just grouped or
    joined by the key breaks the first condition, and a subsequent ``groupBy`` breaks the second. Joining on a
    computed copy of the key satisfies both.

    Args:
        rows: the large side of the join.
        lookup_df: the lookup table. Apart from ``on``, its column names must differ from those of ``rows``.
        on: join key columns, with the same names on both sides. Null keys never match.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: an additional join condition.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    key_aliases = {name: f"_their_{name}" for name in key_cols}
    keys_match = expr(
        " AND ".join(
            f"least({left}, {left}) = least({right}, {right})"
            for left, right in key_aliases.items()
        )
    )
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined.drop(*key_aliases.values())


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, row_id: str, salts: int
) -> DataFrame:
    """Inner join that spreads each key's rows over ``salts`` tasks by replicating ``lookup_df`` once per salt.

    Intended for stateful streaming queries, which run without AQE. Elsewhere, ``lookup_join`` is cheaper.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(row_id), lit(salts)))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated, [on, "_salt"]).drop("_salt")


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, using a null-safe semi-join on all columns of ``keys``."""
    return _filter_by_keys(rows, keys, "left_semi")


def lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, using a null-safe anti-join on all columns of ``keys``."""
    return _filter_by_keys(rows, keys, "left_anti")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_cols = keys.columns
    aliased_keys = keys.selectExpr(*(f"{name} AS _their_{name}" for name in key_cols))
    return rows.join(
        aliased_keys,
        expr(" AND ".join(f"{name} <=> _their_{name}" for name in key_cols)),
        how,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
