"""Size-balanced sharding using a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small versioned map assigns each slot to a shard. Rebalancing
updates that map, so only records in reassigned slots have to be rewritten. All record processing runs in Spark SQL.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    from_json,
    greatest,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from wardhouse.runtime.files import Folder


@dataclass(frozen=True)
class Records:
    """Names of the columns used for sharding. Any may contain nulls and duplicates; a null size counts as 0."""

    key: str = "doc_id"
    size: str = "size"
    group: str = "text"
    """Records with the same value in this column share a slot, unless their total size exceeds a quarter of a shard."""


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard assignment."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_groups: list[int]
    """Hashes of skewed groups that are too large for one slot and are salted by record key across all slots."""

    def publish(self, folder: Folder) -> None:
        """Write this version alongside earlier ones. Raise ``FileExistsError`` if it already exists."""
        folder.publish_text(_map_file_name(self.version), json.dumps(asdict(self)))

    @classmethod
    def load(cls, folder: Folder, version: int | None = None) -> Self | None:
        """Load the given version. By default, load the latest, or return None if the folder has none."""
        name = (
            folder.last_name("map-*.json")
            if version is None
            else _map_file_name(version)
        )
        return cls(**json.loads(folder.read_text(name))) if name else None


def rebalance(
    df: DataFrame,
    num_shards: int,
    map_folder: Folder,
    columns: Records = Records(),
    slots: int = 4096,
) -> ShardMap:
    """Publish a new shard map version to ``map_folder`` that balances ``df`` across ``num_shards`` shards by size.

    A slot is reassigned only if its shard was removed or exceeds the target size. The number of ``slots`` is fixed by
    the first version; it should be many times both the number of shards and the number of cores that write them.
    """
    previous_map = ShardMap.load(map_folder) or ShardMap(0, 0, [-1] * slots, [])
    slots = len(previous_map.shard_of_slot)
    if not 1 <= num_shards <= slots:
        raise ValueError(
            f"The number of shards must be between 1 and the {slots} slots"
        )
    skewed_groups = sorted(
        {*previous_map.spread_groups, *_find_skewed_groups(df, columns, 4 * num_shards)}
    )
    slot_sizes = _totals_by_slot(
        df, _compute_slot(columns, slots, skewed_groups), F.sum(columns.size), slots
    )
    new_map = ShardMap(
        previous_map.version + 1,
        num_shards,
        _reassign_slots(previous_map.shard_of_slot, slot_sizes, num_shards),
        skewed_groups,
    )
    new_map.publish(map_folder)
    return new_map


def assign_shards(
    df: DataFrame, shard_map: ShardMap, columns: Records = Records()
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, a contiguous 0-based row index within each shard.

    Rows are numbered within their slot, so no task sorts a whole shard. Duplicate rows get consecutive positions.
    """
    slots = len(shard_map.shard_of_slot)
    slot = _compute_slot(columns, slots, shard_map.spread_groups)
    shard_row_counts = [0] * shard_map.shards
    slot_offsets = []
    for shard, count in zip(
        shard_map.shard_of_slot, _totals_by_slot(df, slot, F.count("*"), slots)
    ):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += count
    slot_row_number = row_number().over(
        Window.partitionBy(slot).orderBy(columns.key, xxhash64(columns.group))
    )
    return df.withColumns(
        {
            "virtual_slot": slot,
            "shard": _array_literal(shard_map.shard_of_slot)[slot].cast("int"),
            "position": _array_literal(slot_offsets)[slot] + slot_row_number - 1,
        }
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_slot(columns: Records, slots: int, skewed_groups: Sequence[int]) -> Column:
    group_hash = xxhash64(columns.group)
    is_skewed = array_contains(_array_literal(skewed_groups), group_hash)
    return pmod(
        when(is_skewed, xxhash64(group_hash, columns.key)).otherwise(group_hash),
        lit(slots),
    ).cast("int")


def _find_skewed_groups(df: DataFrame, columns: Records, num_parts: int) -> list[int]:
    """Return the hashes of groups with more than 1/``num_parts`` of all bytes. Fewer than ``num_parts`` can qualify."""
    size = greatest(columns.size, lit(0))
    total_bytes = df.agg(F.sum(size)).first()[0] or 0
    group_sizes = df.groupBy(xxhash64(columns.group).alias("group")).agg(
        F.sum(size).alias("bytes")
    )
    return [
        row.group
        for row in group_sizes.filter(col("bytes") > total_bytes // num_parts).collect()
    ]


def _totals_by_slot(
    df: DataFrame, slot: Column, agg_expr: Column, slots: int
) -> list[int]:
    totals = dict(df.groupBy(slot).agg(agg_expr).collect())
    return [totals.get(slot_id) or 0 for slot_id in range(slots)]


def _reassign_slots(
    shard_of_slot: Sequence[int], slot_sizes: Sequence[int], num_shards: int
) -> list[int]:
    """Evict slots from overloaded shards, then place unassigned slots, largest first, on the least loaded shard."""
    assignments = list(shard_of_slot)
    loads = [0] * num_shards
    for shard, size in zip(assignments, slot_sizes):
        if 0 <= shard < num_shards:
            loads[shard] += size
    target_load = sum(slot_sizes) / num_shards
    unassigned_slots = []
    for slot in sorted(
        range(len(slot_sizes)), key=lambda slot_id: -slot_sizes[slot_id]
    ):
        if not 0 <= assignments[slot] < num_shards:
            unassigned_slots.append(slot)
        elif 0 < slot_sizes[slot] <= loads[assignments[slot]] - target_load:
            loads[assignments[slot]] -= slot_sizes[slot]
            unassigned_slots.append(slot)
    load_heap = sorted(zip(loads, range(num_shards)))
    for slot in unassigned_slots:
        load, shard = load_heap[0]
        # Assign empty slots round-robin so that future records do not all go to one shard.
        assignments[slot] = shard if slot_sizes[slot] else slot % num_shards
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], shard))
    return assignments


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal, sent to Spark as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def _map_file_name(version: int) -> str:
    return f"map-{version:06d}.json"
