"""Key-based deduplication, diffs and upserts."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Values of the ``action`` column.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
REMOVED = "removed"


def deduplicate_by_max(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key, preserving any nulls in it.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols_sql = ", ".join(name for name in df.columns if name not in key_cols)
    deduplicated = df.groupBy(*key_cols).agg(
        expr(
            f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _winner"
        )
    )
    return deduplicated.selectExpr(
        *(name if name in key_cols else f"_winner.{name}" for name in df.columns)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    overwrite: Collection[str] | None = None,
) -> DataFrame:
    """Insert rows with new keys and update rows with existing keys. No rows are deleted.

    Args:
        target: the existing table, with one row per key.
        source: incoming rows with the same columns, one per key.
        key_cols: the merge key columns.
        overwrite: the columns to update from ``source`` on a match, even with nulls. Defaults to all columns.

    Returns:
        The full merged table, with an ``action`` column: inserted, updated or unchanged.
    """
    update_cols = [
        name for name in target.columns if overwrite is None or name in overwrite
    ]
    merge_exprs = [
        f"if({'new IS NOT NULL' if name in update_cols else 'old IS NULL'}, new.{name}, old.{name}) AS {name}"
        for name in target.columns
    ]
    unchanged_sql = " AND ".join(f"old.{name} <=> new.{name}" for name in update_cols)
    action_sql = f"if(old IS NULL, '{INSERTED}', if(new IS NULL OR {unchanged_sql}, '{UNCHANGED}', '{UPDATED}'))"
    return _join_before_after(target, source, key_cols).selectExpr(
        *merge_exprs, f"{action_sql} AS action"
    )


def diff_rows(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str], null_keys: bool = True
) -> DataFrame:
    """Return the rows that differ between two snapshots of a table, using null-safe equality.

    Pass ``null_keys=False`` if either snapshot has no null keys, to avoid reshuffling a side partitioned by the key.

    Returns:
        The key columns, ``action`` (inserted, updated or removed) and the structs ``old`` and ``new``, which are
        null if the row is absent from that snapshot.
    """
    action_sql = (
        f"if(old IS NULL, '{INSERTED}', if(new IS NULL, '{REMOVED}', '{UPDATED}'))"
    )
    key_exprs = [f"coalesce(new.{name}, old.{name}) AS {name}" for name in key_cols]
    changed = _join_before_after(before, after, key_cols, null_keys).filter(
        "NOT old <=> new"
    )
    return changed.selectExpr(*key_exprs, f"{action_sql} AS action", "old", "new")


def _join_before_after(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str], null_keys: bool = True
) -> DataFrame:
    row_struct = f"struct({', '.join(before.columns)})"
    if not null_keys:
        old = before.selectExpr(*key_cols, f"{row_struct} AS old")
        new = after.selectExpr(*key_cols, f"{row_struct} AS new")
        return old.join(new, list(key_cols), "full").select("old", "new")
    keys_match = expr(" AND ".join(f"old.{name} <=> new.{name}" for name in key_cols))
    return before.selectExpr(f"{row_struct} AS old").join(
        after.selectExpr(f"{row_struct} AS new"), keys_match, "full"
    )
