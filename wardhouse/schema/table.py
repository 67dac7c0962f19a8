"""Table definitions: columns, constraints and file layout."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

Tables = Mapping[str, DataFrame]
"""DataFrames by table name: an extract, a stored snapshot or a plain dict."""

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class Layout:
    """Physical layout of a table's Parquet files, used for data skipping in place of database indexes.

    Attributes:
        folders_by: partition column. Each value gets its own folder, which enables partition pruning.
        cluster_by: columns whose equal values are co-located. Spark splits a value that is too large for one file.
        sort_by: sort order within a file, which keeps the min/max statistics of row groups and pages selective.
        bloom_filters: columns used in point lookups that come too late in the sort order for min/max pruning.
        searched_by: integer columns used for selective key lookups. Pages are kept small and key ranges are pushed
            down to the scan, which is most effective when the column is first in the sort order.
    """

    folders_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()

    @classmethod
    def for_search(cls, *columns: str) -> Layout:
        """Return a layout sorted by the given columns and optimized for lookups on them."""
        return cls(sort_by=columns, searched_by=columns)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Parquet enforces none of the constraints; ``wardhouse.quality`` checks them.

    Attributes:
        name: table name used for storage and queries.
        columns: SQL type by column name, in order. ``varchar(n)`` is stored as an unbounded string.
        composite_key: primary key columns, if the key is not just the first column.
        unique: additional unique constraints, each a tuple of columns.
        required: columns that should not be null.
        references: referenced table by foreign key column.
        has_surrogate_key: whether the first column is a surrogate key generated by the warehouse.
        patched_by: columns identifying the group of rows that a patch replaces; defaults to the primary key.
        layout: physical layout of the stored files.
    """

    name: str
    columns: Mapping[str, str]
    composite_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    references: Mapping[str, Table] = field(default_factory=dict)
    has_surrogate_key: bool = False
    patched_by: tuple[str, ...] = ()
    layout: Layout = Layout()

    @property
    def id(self) -> str:
        """The name of the first column."""
        return next(iter(self.columns))

    @property
    def key(self) -> tuple[str, ...]:
        """The primary key columns."""
        return self.composite_key or (self.id,)

    @property
    def types(self) -> dict[str, str]:
        """The Spark data type used to store each column."""
        return {
            name: "string" if _VARCHAR.fullmatch(dtype) else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def text_limits(self) -> dict[str, int]:
        """The declared maximum length of each ``varchar`` column."""
        matches = {
            name: _VARCHAR.fullmatch(dtype) for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def is_number(self, columns: Iterable[str]) -> bool:
        """Return whether ``columns`` consists of a single ``int`` or ``bigint`` column."""
        return [self.columns[name] for name in columns] in (["int"], ["bigint"])

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. ``LIMIT 0`` lets the optimizer eliminate joins against it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
