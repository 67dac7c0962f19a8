"""Test the operators against brute-force Python implementations, using random data with many ties and a hot key."""

from collections import Counter
from datetime import date
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, when

from tests.support.rows import to_multiset, create_df, collect_tuples
from wardhouse.operators.graphs import connected_components, find_roots
from wardhouse.operators.groups import forward_fill, with_group_size
from wardhouse.operators.joins import (
    having_keys,
    lacking_keys,
    lookup_join,
    salted_join,
)
from wardhouse.operators.keys import NUM_KEY_BUCKETS, assign_surrogate_keys
from wardhouse.operators.merge import diff_rows, deduplicate_by_max, upsert
from wardhouse.operators.versions import (
    MIN_EFFECTIVE_DATE,
    EFFECTIVE_END,
    MAX_EFFECTIVE_DATE,
    IS_CURRENT,
    EFFECTIVE_START,
    apply_scd2_changes,
    point_in_time_join,
)


@pytest.fixture
def random() -> Random:
    return Random(1)


class TestJoins:
    @pytest.fixture
    def rows(self, spark):
        return create_df(
            spark, "id int, key int", [(1, 10), (2, 10), (3, 20), (4, None)]
        )

    @pytest.fixture
    def names(self, spark):
        return create_df(spark, "key int, name string", [(10, "ten"), (None, "none")])

    def test_lookup_join_does_not_match_null_keys(self, rows, names):
        assert dict(collect_tuples(lookup_join(rows, names, "key"), "id", "name")) == {
            1: "ten",
            2: "ten",
            3: None,
            4: None,
        }

    def test_salted_join_matches_unsalted_join(self, rows, names):
        assert to_multiset(
            salted_join(rows, names, "key", "id", salts=4)
        ) == to_multiset(rows.join(names, "key"))

    def test_semi_and_anti_joins_are_complementary_and_null_safe(self, rows, names):
        keys_df = names.select("key").union(names.select("key"))
        assert to_multiset(having_keys(rows, keys_df), "id") == to_multiset(
            [(1,), (2,), (4,)]
        )
        assert to_multiset(lacking_keys(rows, keys_df), "id") == to_multiset([(3,)])


class TestKeys:
    def test_preserves_existing_keys_and_assigns_unique_higher_keys(self, spark):
        df = spark.range(3 * NUM_KEY_BUCKETS).withColumn(
            "key", when(col("id") < 100, col("id") + 1)
        )
        keys = dict(collect_tuples(assign_surrogate_keys(df, "key", ["id"], above=100)))
        assert len(set(keys.values())) == 3 * NUM_KEY_BUCKETS
        assert all(
            key == row_id + 1 if row_id < 100 else key > 100
            for row_id, key in keys.items()
        )

    def test_keys_do_not_depend_on_partitioning(self, spark):
        df = spark.range(5000).withColumn("key", lit(None).cast("bigint"))
        shuffled_df = df.repartition(7).sortWithinPartitions(desc("id"))
        assert to_multiset(
            assign_surrogate_keys(df, "key", ["id"], above=2**40)
        ) == to_multiset(
            assign_surrogate_keys(shuffled_df, "key", ["id"], above=2**40)
        )


class TestMerge:
    SCHEMA = "id int, kept string, taken string"

    def test_deduplicate_keeps_entire_max_row(self, spark):
        duplicates = [(1, 1, 9, "old"), (1, 2, 1, "a"), (1, 2, 2, None)]
        df = create_df(spark, "id int, day int, tie int, value string", duplicates)
        assert collect_tuples(deduplicate_by_max(df, ["id"], ["day", "tie"])) == [
            (1, 2, 2, None)
        ]

    def test_upsert_overwrites_only_listed_columns_including_nulls(self, spark):
        target_df = create_df(
            spark,
            self.SCHEMA,
            [(1, "a", "a"), (2, "b", None), (3, "c", "c"), (None, None, None)],
        )
        updates_df = create_df(
            spark,
            self.SCHEMA,
            [(1, "x", None), (2, "x", None), (4, "x", "x"), (None, "x", "x")],
        )
        assert to_multiset(
            upsert(target_df, updates_df, ["id"], overwrite=["taken"])
        ) == to_multiset(
            [
                (1, "a", None, "updated"),
                (2, "b", None, "unchanged"),
                (3, "c", "c", "unchanged"),
                (4, "x", "x", "inserted"),
                (None, None, "x", "updated"),
            ]
        )

    def test_diff_excludes_unchanged_rows(self, spark):
        before_df = create_df(
            spark, self.SCHEMA, [(1, None, "a"), (2, None, "b"), (3, "c", "c")]
        )
        after_df = create_df(
            spark, self.SCHEMA, [(1, None, "a"), (2, "b", "b"), (4, None, None)]
        )
        actions = dict(
            collect_tuples(diff_rows(before_df, after_df, ["id"]), "id", "action")
        )
        assert actions == {2: "updated", 3: "removed", 4: "inserted"}


class TestVersions:
    SCHEMA = "id int, load_date date, name string, untracked int"
    DAYS = [date(2025, 1, day) for day in range(1, 6)]

    def history(self, spark, changes, versions_df=None, **options):
        versions_df = versions_df or create_df(
            spark, f"{self.SCHEMA}, {EFFECTIVE_START} date", []
        )
        history_df = apply_scd2_changes(
            versions_df,
            create_df(spark, self.SCHEMA, changes),
            "id",
            ["name"],
            **options,
        )
        return history_df.orderBy("id", EFFECTIVE_START)

    def test_creates_versions_only_for_tracked_changes_including_reverts(self, spark):
        names = ["a", "a", None, None, "a"]
        changes = [
            (1, day, name, day.day) for day, name in zip(self.DAYS, names, strict=True)
        ]
        assert collect_tuples(
            self.history(spark, changes),
            "name",
            "untracked",
            EFFECTIVE_START,
            EFFECTIVE_END,
            IS_CURRENT,
        ) == [
            ("a", 1, MIN_EFFECTIVE_DATE, self.DAYS[2], False),
            (None, 3, self.DAYS[2], self.DAYS[4], False),
            ("a", 5, self.DAYS[4], MAX_EFFECTIVE_DATE, True),
        ]

    def test_single_batch_matches_daily_incremental_loads(self, spark, random):
        changes = [
            (key, day, random.choice(["a", "b", None]), day.day)
            for key in range(20)
            for day in self.DAYS[:3]
        ]
        changes = random.sample(changes, 45)
        versions_df = None
        for day in self.DAYS[:3]:
            versions_df = self.history(
                spark, [change for change in changes if change[1] == day], versions_df
            )
        assert collect_tuples(versions_df) == collect_tuples(
            self.history(spark, changes)
        )

    def test_same_day_change_replaces_existing_version(self, spark):
        first_day, second_day, *_ = self.DAYS
        changes = [
            (1, first_day, "a", 0),
            (1, second_day, "b", 0),
            (2, first_day, "a", 0),
            (2, second_day, "b", 0),
        ]
        versions_df = self.history(spark, changes)
        corrected_df = self.history(
            spark, [(1, second_day, "c", 0), (2, second_day, "a", 0)], versions_df
        )
        assert collect_tuples(corrected_df, "id", "name", IS_CURRENT) == [
            (1, "a", False),
            (1, "c", True),
            (2, "a", True),
        ]

    def test_backdating_and_null_safety_can_be_disabled(self, spark):
        changes = [(1, self.DAYS[0], None, 0), (1, self.DAYS[1], "filled", 0)]
        history_df = self.history(spark, changes, backdate=False, null_safe=False)
        assert collect_tuples(history_df, "name", EFFECTIVE_START) == [
            (None, self.DAYS[0])
        ]

    def test_point_in_time_join_matches_exactly_one_version_per_date(self, spark):
        versions_df = self.history(
            spark, [(1, self.DAYS[0], "old", 0), (1, self.DAYS[2], "new", 0)]
        )
        expected = {
            date(1800, 1, 1): "old",
            self.DAYS[1]: "old",
            self.DAYS[2]: "new",
            MAX_EFFECTIVE_DATE: "new",
        }
        df = create_df(spark, "id int, day date", [(1, day) for day in expected])
        assert to_multiset(
            point_in_time_join(df, versions_df, "id", col("day")), "day", "name"
        ) == to_multiset(expected.items())


class TestGroups:
    def test_group_sizes(self, spark, random):
        rows = [(row_id, random.choice([0, 0, row_id])) for row_id in range(1, 300)]
        sizes = Counter(group for _, group in rows)
        result_df = with_group_size(
            create_df(spark, "id int, team int", rows), "team", "id", "size"
        )
        assert to_multiset(result_df) == to_multiset(
            (row_id, group, sizes[group]) for row_id, group in rows
        )

    def test_forward_fill_crosses_blocks_but_not_groups(self, spark, random):
        positions = sorted(random.sample(range(-300, 300), 200))
        rows = [
            (random.choice("aab"), pos, str(pos) if random.random() < 0.06 else None)
            for pos in positions
        ]
        last_values, expected = {}, []
        for group, position, value in rows:
            last_values[group] = value or last_values.get(group)
            expected.append((group, position, last_values[group]))
        sparse_df = create_df(spark, "file string, position bigint, value string", rows)
        assert to_multiset(
            forward_fill(sparse_df, "file", "position", "value", block_bits=3)
        ) == to_multiset(expected)


class TestGraphs:
    def test_finds_roots_of_long_chain_and_random_forest(self, spark, random):
        parents = {node: node - 1 for node in range(1, 150)}
        parents |= {
            node: random.randrange(140, node)
            for node in range(160, 400)
            if random.random() < 0.9
        }

        def find_root_and_depth(node):
            depth = 0
            while node in parents:
                node, depth = parents[node], depth + 1
            return node, depth

        roots_df = find_roots(
            create_df(spark, "node bigint, parent bigint", parents.items())
        )
        assert to_multiset(roots_df) == to_multiset(
            (node, *find_root_and_depth(node)) for node in parents
        )

    def test_finds_components_of_shuffled_path_star_and_random_edges(
        self, spark, random
    ):
        path = random.sample(range(-30, 30), 60)
        edges = [
            *zip(path, path[1:], strict=False),
            *((199, leaf) for leaf in range(100, 199)),
            (7, 7),
            (999, 999),
        ]
        edges += [
            (random.randrange(300, 400), random.randrange(300, 400)) for _ in range(45)
        ]
        labels = {node: node for edge in edges for node in edge}
        for _, (src, dst) in product(labels, edges):
            labels[src] = labels[dst] = min(labels[src], labels[dst])
        components_df = connected_components(
            create_df(spark, "one bigint, other bigint", edges)
        )
        assert to_multiset(components_df) == to_multiset(
            (node, label) for node, label in labels.items() if label != node
        )

    def test_no_edges(self, spark):
        assert (
            connected_components(
                create_df(spark, "one bigint, other bigint", [])
            ).count()
            == 0
        )
