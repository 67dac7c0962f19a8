"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and nothing is ever overwritten or deleted. A job commits by adding one small
JSON file that lists the folders of every table::

    <root>/<table>/write=v<version>-<random>/...
    <root>/_commits/<version>.json

Readers only see data listed in commit files, so a job that fails midway has no visible effect and is safe to rerun.
Only one writer is supported at a time; a second writer that started from the same version fails on commit.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wardhouse.errors import ConcurrentCommitError, MissingTableError
from wardhouse.operators.joins import having_keys, lacking_keys, union_by_name
from wardhouse.operators.key_sets import KeySet
from wardhouse.operators.merge import diff_rows
from wardhouse.operators.ranges import (
    PAGE_BITS,
    HistogramBin,
    build_range_filter_from_histogram,
)
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import compact_writer
from wardhouse.schema.table import Table

MAX_PATCHES = 7
"""Maximum patches per table. Exceeding it triggers a full compaction, so a daily job rewrites a table weekly."""

MAX_FOLDERS = 30
"""Maximum data folders per table. An append that exceeds it compacts all but the first, usually the largest."""


@dataclass(frozen=True)
class StoredTable:
    """Metadata for one table in a commit file.

    Attributes:
        patched_keys: the minimum key, maximum key and row count of each patch, if the patch key is numeric.
    """

    ddl: str
    patched_by: list[str]
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    highest_key: int = 0
    patched_keys: list[HistogramBin] = field(default_factory=list)


class Store:
    """All committed versions of the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.commits = self.root.child("_commits")

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [
            _parse_commit_version(name)
            for name in self.commits.names()
            if name.endswith(".json")
        ]

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version."""
        commit_record = json.loads(self.commits.read_text(_commit_file_name(version)))
        tables = {
            name: StoredTable(**metadata)
            for name, metadata in commit_record["tables"].items()
        }
        return Snapshot(
            self,
            version,
            tables,
            commit_record["properties"],
            commit_record["rows_written"],
        )

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if nothing has been committed."""
        latest_commit_file = self.commits.last_name("*.json")
        return (
            self.at(_parse_commit_version(latest_commit_file))
            if latest_commit_file
            else Snapshot(self, 0, {}, {}, {})
        )

    def begin(self) -> Transaction:
        """Begin a transaction on the latest snapshot."""
        return Transaction(self.latest())

    def branch_from(self, source: Snapshot, without: Iterable[Table] = ()) -> Snapshot:
        """Initialize this empty store as a shallow clone of ``source``, to run jobs without affecting the original.

        No data is copied: the first commit references the source's folders, which must therefore stay in place.
        """
        if self.versions():
            raise ValueError(f"{self.root.path} is not empty")
        resolve_path = source.store.locate
        tables = {
            name: replace(
                metadata,
                folders=[*map(resolve_path, metadata.folders)],
                patches=[*map(resolve_path, metadata.patches)],
            )
            for name, metadata in source.stored.items()
        }
        transaction = Transaction(
            Snapshot(self, source.version, tables, source.properties, {})
        )
        for table in without:
            transaction.drop(table)
        return transaction.commit("branch")

    def locate(self, folder: str) -> str:
        """Resolve a folder from a commit to its full path. A store's own folders are relative, so it can be moved."""
        return folder if ":/" in folder else f"{self.root.path}/{folder}"


class Snapshot(Mapping[str, DataFrame]):
    """One version of a store, as a mapping from table name to DataFrame.

    Attributes:
        version: the version number, starting at 1; 0 for an empty store.
        properties: metadata that jobs persist between runs, such as the last applied change feed position.
        rows_written: the number of rows written by this version's commit, by table name.
    """

    def __init__(
        self,
        store: Store,
        version: int,
        stored: dict[str, StoredTable],
        properties: dict,
        rows_written: dict[str, int],
    ) -> None:
        self.store = store
        self.spark = store.spark
        self.version = version
        self.stored = stored
        self.properties = properties
        self.rows_written = rows_written
        self._scans: dict[tuple[str, ...], DataFrame] = {}
        self._key_sets: list[KeySet] = []

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(f"{self.store.root.path} has no table {name}")
        return self._rows(name, None, {})

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(list(self.stored))

    def __len__(self) -> int:
        return len(self.stored)

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``only``. A table that was never written reads as empty.

        For key columns in the layout's ``searched_by``, the scan skips Parquet pages that contain none of the keys.
        """
        if table.name not in self:
            return table.empty(self.spark)
        if only is None:
            return self[table.name]
        lookup_columns = [
            name for name in table.layout.searched_by if name in only.columns
        ]
        range_filters = {
            name: build_range_filter_from_histogram(
                self.key_set(only, name).cells, name
            )
            for name in lookup_columns
        }
        # Unsorted tables are small, so computing key statistics for them would cost more than it saves.
        if table.layout.sort_by and table.is_number(only.columns):
            return self._rows(
                table.name, self.key_set(only, *only.columns).having, range_filters
            )
        return self._rows(table.name, partial(having_keys, keys=only), range_filters)

    def key_set(self, df: DataFrame, column: str) -> KeySet:
        """Return the ``KeySet`` for a column. It is cached because a job looks up the same keys in several tables."""
        keys = df.select(column)
        for cached in list(self._key_sets):
            if cached.keys.columns == [column] and cached.keys.sameSemantics(keys):
                return cached
        self._key_sets.append(new_key_set := KeySet.of(keys))
        return new_key_set

    def highest_key(self, table: Table) -> int:
        """Return the highest surrogate key ever written to the table, or 0."""
        return self.stored[table.name].highest_key if table.name in self else 0

    def changes_since(self, baseline: Snapshot, table: Table) -> DataFrame:
        """Run ``diff_rows`` against an earlier snapshot. If the table was only patched, compare just the patched keys."""
        old_metadata = baseline.stored.get(table.name)
        new_metadata = self.stored[table.name]
        changed_keys = None
        if old_metadata is not None and old_metadata.folders == new_metadata.folders:
            new_patches = new_metadata.patches[len(old_metadata.patches) :]
            patches_df = (
                self._scan_patches(table.name, new_patches)
                if new_patches
                else table.empty(self.spark)
            )
            changed_keys = patches_df.select(*new_metadata.patched_by)
        return diff_rows(
            baseline.read(table, changed_keys),
            self.read(table, changed_keys),
            table.key,
        )

    def create_views(self, tables: Iterable[Table] | None = None) -> None:
        """Register the given tables (all by default) as temporary views."""
        for name in self if tables is None else (table.name for table in tables):
            self[name].createOrReplaceTempView(name)

    def _rows(
        self,
        name: str,
        key_filter: Callable[[DataFrame], DataFrame] | None,
        range_filters: Mapping[str, Column],
    ) -> DataFrame:
        def apply_range_filters(df: DataFrame, columns: Iterable[str]) -> DataFrame:
            return reduce(
                lambda acc, column: acc.filter(range_filters[column]), columns, df
            )

        def apply_filters(df: DataFrame) -> DataFrame:
            return (
                df
                if key_filter is None
                else key_filter(apply_range_filters(df, range_filters))
            )

        metadata = self.stored[name]
        base_df = apply_filters(self._scan(metadata.folders, metadata.ddl))
        if not metadata.patches:
            return base_df
        patches_df = apply_range_filters(
            self._scan_patches(name, metadata.patches),
            range_filters.keys() & metadata.patched_by,
        )
        unpatched_df = _exclude_patched_keys(
            base_df, patches_df.select(*metadata.patched_by), metadata
        )
        if len(metadata.patches) > 1:
            latest_patch = F.max("_patch").over(
                Window.partitionBy(*metadata.patched_by)
            )
            patches_df = patches_df.withColumn(
                "_removed", col("_removed") | (col("_patch") < latest_patch)
            )
        return unpatched_df.unionByName(
            apply_filters(
                patches_df.filter(~col("_removed")).drop("_patch", "_removed")
            )
        )

    def _scan_patches(self, name: str, folders: list[str]) -> DataFrame:
        return self._scan(
            folders, f"{self.stored[name].ddl}, _patch int, _removed boolean"
        )

    def _scan(self, folders: list[str], ddl: str) -> DataFrame:
        """Read folders in one scan. Treating ``write=...`` as a partition allows nested partitions in each folder."""
        if (cache_key := tuple(folders)) not in self._scans:
            paths_by_parent = groupby(
                map(self.store.locate, folders),
                key=lambda path: path.rpartition("/")[0],
            )
            self._scans[cache_key] = union_by_name(
                self.spark.read.schema(f"{ddl}, write string")
                .option("basePath", parent)
                .parquet(*paths)
                .drop("write")
                for parent, paths in paths_by_parent
            )
        return self._scans[cache_key]


class Transaction(Snapshot):
    """An uncommitted version of a store. It reads its own writes, which other readers see only after ``commit``.

    Different tables may be written from different threads.

    Attributes:
        parent: the snapshot the transaction started from.
    """

    def __init__(self, parent: Snapshot) -> None:
        super().__init__(
            parent.store,
            parent.version + 1,
            dict(parent.stored),
            dict(parent.properties),
            {},
        )
        self.parent = parent
        self._scans = parent._scans
        self._key_sets = parent._key_sets

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        folder, _ = self._write(table, table.conform(df))
        self._update(table, folders=[folder], patches=[], patched_keys=[])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them, read back from storage. Only for tables that are never patched."""
        folder, (_, _, row_count) = self._write(table, table.conform(df))
        folders = self.stored[table.name].folders
        if row_count or not folders:
            folders = [*folders, folder]
        if len(folders) > MAX_FOLDERS:
            compacted_folder, _ = self._write(table, self._scan(folders[1:], table.ddl))
            folders = [folders[0], compacted_folder]
        self._update(table, folders=folders)
        return self._scan([folder], table.ddl)

    def patch(
        self, table: Table, df: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert and delete rows using merge-on-read, and return the upserted rows, read back from storage.

        Rows in ``df`` replace all stored rows with the same ``table.patched_by`` key. Keys that are in ``removed``
        but not in ``df`` are deleted. Readers apply a patch with an anti-join and a union.
        """
        if table.name not in self:
            self.replace(table, df)
            return self[table.name]
        metadata = self.stored[table.name]
        change_dfs = [table.conform(df).withColumn("_removed", lit(False))]
        if removed is not None:
            change_dfs.append(
                removed.select(*metadata.patched_by, lit(True).alias("_removed"))
            )
        patch_df = union_by_name(change_dfs).withColumn(
            "_patch", lit(len(metadata.patches))
        )
        folder, (min_key, max_key, row_count) = self._write(
            table, patch_df, arranged=False
        )
        if row_count:
            key_bins = [] if min_key is None else [(min_key, max_key, row_count)]
            self._update(
                table,
                patches=[*metadata.patches, folder],
                patched_keys=[*metadata.patched_keys, *key_bins],
            )
        if len(self.stored[table.name].patches) > MAX_PATCHES:
            self.replace(table, self[table.name])
        return (
            self._scan_patches(table.name, [folder])
            .filter(~col("_removed"))
            .drop("_patch", "_removed")
        )

    def drop(self, table: Table) -> None:
        """Drop a table from this and later versions. Its files are retained for earlier versions."""
        self.stored.pop(table.name, None)

    def commit(self, operation: str, **properties: object) -> Snapshot:
        """Atomically commit all writes and the given properties."""
        commit_record = {
            "version": self.version,
            "operation": operation,
            "finished_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "rows_written": dict(sorted(self.rows_written.items())),
            "properties": {**self.properties, **properties},
            "tables": {
                name: asdict(metadata) for name, metadata in sorted(self.stored.items())
            },
        }
        try:
            self.store.commits.publish_text(
                _commit_file_name(self.version), json.dumps(commit_record, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"Version {self.version} of {self.store.root.path} exists already"
            ) from exc
        return self.store.at(self.version)

    def _write(
        self, table: Table, df: DataFrame, arranged: bool = True
    ) -> tuple[str, HistogramBin]:
        """Write a new folder and return its name, with the key range (for numeric keys) and row count."""
        layout = table.layout
        partition_columns = (
            [layout.folders_by] if arranged and layout.folders_by else []
        )
        if arranged and layout.cluster_by:
            df = df.hint("rebalance", *layout.cluster_by)
        observation = Observation()
        max_surrogate_key = F.max(table.id if table.has_surrogate_key else lit(0))
        patch_key_columns = table.patched_by or table.key
        key_expr = (
            patch_key_columns[0]
            if table.is_number(patch_key_columns)
            else "bigint(NULL)"
        )
        key_bounds = (expr(f"min({key_expr}) AS low"), expr(f"max({key_expr}) AS high"))
        df = df.observe(
            observation,
            count("*").alias("rows"),
            max_surrogate_key.alias("highest_key"),
            *key_bounds,
        )
        if layout.sort_by and (arranged or layout.searched_by):
            df = df.sortWithinPartitions(*partition_columns, *layout.sort_by)

        folder = f"{table.name}/{_folder_prefix(self.version)}{uuid4().hex[:12]}"
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in layout.bloom_filters
        }
        writer = (
            compact_writer(df)
            .options(**bloom_filter_options)
            .option("parquet.bloom.filter.adaptive.enabled", "true")
        )
        if layout.searched_by:
            writer = writer.option("parquet.page.row.count.limit", 1 << PAGE_BITS)
        writer.parquet(self.store.locate(folder), partitionBy=partition_columns)

        metrics = observation.get
        self.rows_written[table.name] = (
            self.rows_written.get(table.name, 0) + metrics["rows"]
        )
        self._update(
            table, highest_key=max(self.highest_key(table), metrics["highest_key"] or 0)
        )
        return folder, (metrics["low"], metrics["high"], metrics["rows"])

    def _update(self, table: Table, **changes: object) -> None:
        default_metadata = StoredTable(table.ddl, list(table.patched_by or table.key))
        self.stored[table.name] = replace(
            self.stored.get(table.name, default_metadata), ddl=table.ddl, **changes
        )


def _exclude_patched_keys(
    df: DataFrame, patched_keys: DataFrame, metadata: StoredTable
) -> DataFrame:
    """Exclude rows whose key is in ``patched_keys``. No shuffle is needed if every patch has key statistics."""
    if len(metadata.patched_keys) < len(metadata.patches):
        return lacking_keys(df, patched_keys)
    min_keys, max_keys, row_counts = zip(*metadata.patched_keys, strict=True)
    return KeySet(
        patched_keys, [(min(min_keys), max(max_keys), sum(row_counts))]
    ).lacking(df)


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _parse_commit_version(commit_file: str) -> int:
    return int(commit_file.removesuffix(".json"))


def _folder_prefix(version: int) -> str:
    return f"write=v{version:08d}-"
