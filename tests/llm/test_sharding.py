import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import (
    collect_checking_passthrough,
    table,
    add_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.rows import to_multiset, collect_tuples
from wardhouse.llm.sharding import (
    Records,
    ShardMap,
    assign_shards,
    rebalance,
    write_shards,
)
from wardhouse.runtime.files import Folder

RECORDS = Records(size="weight")
SCHEMA = "doc_id bigint, text string, weight bigint"
ROWS = [
    *((n, f"text {n % 1500}", Random(n % 1500).randint(16, 400)) for n in range(2000)),
    *((n, "a third of all rows", 200) for n in range(2000, 3000)),
    *[
        (None, None, None),
        (None, None, None),
        (5, "text 5", 20),
        (6, "", 16),
        (7, "very long", 20_000),
    ],
]


@pytest.fixture
def maps(spark, tmp_path):
    return Folder(spark, str(tmp_path / "maps"))


@pytest.fixture(scope="module")
def rows(spark):
    return add_conflicting_columns(table(spark, SCHEMA, ROWS))


def get_shard_loads(assignments: list[tuple]) -> Counter:
    loads = Counter()
    for shard, weight, *_ in assignments:
        loads[shard] += weight or 0
    return loads


def test_shards_are_balanced_and_numbered_contiguously(rows, maps):
    sharded_df = assign_shards(rows, rebalance(rows, 8, maps, RECORDS), RECORDS)
    assignments = collect_checking_passthrough(
        sharded_df, "shard", "weight", "position", "text", "doc_id"
    )
    assert to_multiset(
        (doc_id, text, weight) for _, weight, _, text, doc_id in assignments
    ) == to_multiset(ROWS)
    loads = get_shard_loads(assignments)
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )

    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for shard, _, position, text, _ in assignments:
        positions_by_shard[shard].append(position)
        shards_by_text[text].add(shard)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "a third of all rows"
    ]
    assert not re.search(
        "EvalPython|Pandas|Arrow|SinglePartition", get_physical_plan(sharded_df)
    )


@pytest.mark.parametrize(("shards", "most_moved"), [(8, 0.01), (9, 0.12), (7, 0.14)])
def test_rebalance_limits_data_movement_and_retains_previous_version(
    rows, maps, shards, most_moved
):
    old_map = rebalance(rows, 8, maps, RECORDS)
    new_map = rebalance(rows, shards, maps, RECORDS, slots=16)
    assert (ShardMap.load(maps, 1), ShardMap.load(maps), new_map.version) == (
        old_map,
        new_map,
        2,
    )
    assignments = collect_tuples(
        assign_shards(rows, new_map, RECORDS), "shard", "weight", "virtual_slot"
    )
    loads = get_shard_loads(assignments)
    moved_weight = sum(
        weight or 0
        for shard, weight, slot in assignments
        if old_map.shard_of_slot[slot] != shard
    )
    assert len(loads) == shards and max(loads.values()) < 1.01 * min(loads.values())
    assert moved_weight <= most_moved * loads.total()
    with pytest.raises(FileExistsError):
        new_map.publish(maps)


def test_written_shards_round_trip(spark, maps, tmp_path):
    df = table(spark, SCHEMA, ROWS)
    write_shards(
        assign_shards(df, rebalance(df, 3, maps, RECORDS), RECORDS),
        str(tmp_path / "shards"),
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *df.columns
    ) == to_multiset(ROWS)


def test_empty_table_produces_uniform_shard_map(spark, maps):
    empty_df = table(spark, SCHEMA, [])
    shard_map = rebalance(empty_df, 4, maps, RECORDS)
    assert Counter(shard_map.shard_of_slot) == dict.fromkeys(range(4), 1024)
    assert collect_tuples(assign_shards(empty_df, shard_map, RECORDS)) == []
