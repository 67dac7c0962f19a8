"""Tests that loads, refreshes and reports avoid unnecessary shuffles and writes."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support.plans import get_physical_plan, recorded_tasks, settings
from tests.support.rows import to_multiset, create_df
from tests.support.small_hospital import LOAD_DATE
from wardhouse.errors import IntegrityError
from wardhouse.operators.key_sets import (
    SMALL_KEY_SET_THRESHOLD,
    MAX_BITMAP_WORDS,
    KeySet,
)
from wardhouse.operators.ranges import BASE_RANGE_COUNT, build_range_filter
from wardhouse.plans.bridges import DIAGNOSIS_BRIDGE
from wardhouse.plans.fact import count_diagnoses
from wardhouse.plans.load import STAGING_TABLES_BY_ID, FullLoad
from wardhouse.quality.drift import warehouse_drift
from wardhouse.quality.warehouse import verify_warehouse
from wardhouse.reports.timeline import _collect_code_lists
from wardhouse.schema.production import ENCOUNTER_DIAGNOSES
from wardhouse.schema.star import BRIDGE_DIAGNOSES, FACT_ENCOUNTERS
from wardhouse.schema.table import Layout, Table
from wardhouse.sources.changes import get_latest_state

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
NUM_ROWS = 200_000

OWNERS = Table("owners", {"owner_key": "bigint"})
VISITS = Table(
    "visits",
    {"visit_key": "bigint", "owner_key": "bigint"},
    references={"owner_key": OWNERS},
)


@pytest.fixture
def shuffled(spark, tmp_path):
    """Provide a helper that runs an action with a low broadcast threshold and returns (result, shuffled row count)."""

    def measure_shuffle(action):
        with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), recorded_tasks(
            spark, tmp_path
        ) as tasks:
            result = action()
        return result, sum(task.rows_shuffled for task in tasks)

    return measure_shuffle


def test_verify_warehouse_does_not_shuffle_a_row_per_key(spark, shuffled):
    ids_df = spark.range(NUM_ROWS, numPartitions=2)
    visits_df = ids_df.select(
        col("id").alias("visit_key"), expr("id div 2 AS owner_key")
    )
    star = {"owners": ids_df.toDF("owner_key"), "visits": visits_df}
    assert shuffled(lambda: verify_warehouse(star, [OWNERS, VISITS]))[1] < NUM_ROWS / 10


@pytest.mark.parametrize(
    ("owners", "used", "broken"),
    [
        ([63, 64], 0, {"visits(owner_key) foreign key": 1}),
        ([None, -1], 63, {"visits(owner_key) foreign key": 1}),
        ([-(2**63), 2**63 - 1, 2**63 - 1], None, {"owners(owner_key) unique": 2}),
        ([None, None, 0], 0, {"owners(owner_key) unique": 2}),
    ],
)
def test_detects_single_violation_at_bitmap_word_boundary(spark, owners, used, broken):
    star = {
        "owners": create_df(spark, OWNERS, zip(owners)),
        "visits": create_df(spark, VISITS, [(1, used)]),
    }
    with pytest.raises(IntegrityError) as exc_info:
        verify_warehouse(star, [OWNERS, VISITS])
    assert exc_info.value.broken == broken


@pytest.mark.parametrize(
    ("names", "broken"), [(["a", None], "required"), (["a", "a"], "unique")]
)
def test_detects_single_violation_in_string_column(spark, names, broken):
    wards = Table(
        "wards",
        {"ward_key": "bigint", "name": "string"},
        unique=(("name",),),
        required=("name",),
    )
    with pytest.raises(IntegrityError, match=broken):
        verify_warehouse({"wards": create_df(spark, wards, enumerate(names))}, [wards])


def test_reload_does_not_shuffle_replaced_bridge_table(
    spark, small_store, small_source, shuffled
):
    ids_df = spark.range(100, 5100).selectExpr(
        "xxhash64(id) AS encounter_id", "xxhash64(id, 1) AS encounter_key"
    )
    codes_df = spark.range(40).toDF("diagnosis_key")
    draft = small_store.begin()
    for table, keys_df in (
        (FACT_ENCOUNTERS, ids_df),
        (BRIDGE_DIAGNOSES, ids_df.crossJoin(codes_df)),
    ):
        draft.replace(
            table, keys_df.crossJoin(draft[table.name].drop(*keys_df.columns).limit(1))
        )
    draft.commit("many links")
    encounters_df = ids_df.select("encounter_id").crossJoin(
        small_source["encounters"].drop("encounter_id").limit(1)
    )

    reload = FullLoad(
        small_store,
        {**small_source, "encounters": encounters_df},
        LOAD_DATE,
        refreshable=False,
    )
    reload.write_dimensions()
    assert shuffled(reload.write_facts)[1] < NUM_ROWS / 2
    assert [
        reload.draft[table.name].count()
        for table in (FACT_ENCOUNTERS, BRIDGE_DIAGNOSES)
    ] == [5000, 0]


def create_diagnosis_links_df(spark, num_rows=NUM_ROWS):
    """Create ten diagnosis links per encounter, where the last duplicates the diagnosis code of the first."""
    exprs = ("id", "id div 10", "id % 10 % 9", "int(id % 10 + 1)")
    return (
        spark.range(num_rows, numPartitions=2)
        .selectExpr(*exprs)
        .toDF(*ENCOUNTER_DIAGNOSES.columns)
    )


def test_get_latest_state_does_not_shuffle_unchanged_rows(spark, shuffled):
    links_df = create_diagnosis_links_df(spark)
    metadata = {
        "source_table": "encounter_diagnoses",
        "update_date": 1,
        "change_id": 1,
        "load_date": 1,
    }
    changes_df = links_df.filter("diagnosis_sequence = 1").withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    latest_state = get_latest_state(
        {"encounter_diagnoses": links_df},
        changes_df.withColumn("diagnosis_sequence", lit(0)),
    )
    count_exprs = (
        "count(*)",
        "count_if(diagnosis_sequence = 0)",
        "count_if(diagnosis_sequence = 1)",
    )
    counts, rows_shuffled = shuffled(
        lambda: latest_state["encounter_diagnoses"].selectExpr(*count_exprs).first()
    )
    assert counts == (NUM_ROWS, NUM_ROWS / 10, 0) and rows_shuffled < NUM_ROWS / 4


@pytest.mark.parametrize("more", [0, 2 * SMALL_KEY_SET_THRESHOLD])
@pytest.mark.parametrize("edges", [[None, -1, 63, 2**63 - 1], [0, -64, 64, -(2**63)]])
def test_key_set_distinguishes_adjacent_keys(spark, edges, more):
    keys = {*edges, *range(1000, 1000 + 3 * more, 3)}
    values = [None, None, -(2**63), 2**63 - 64, 2**63 - 1, *range(-70, 1200)]
    df = create_df(spark, OWNERS, zip(values))
    key_set = KeySet.of(create_df(spark, OWNERS, zip([*keys, *edges])))
    assert to_multiset(key_set.having(df)) == to_multiset(
        (value,) for value in values if value in keys
    )
    assert to_multiset(key_set.lacking(df)) == to_multiset(
        (value,) for value in values if value not in keys
    )


def test_keys_too_sparse_for_bitmap_are_not_broadcast(spark):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        matched_df = KeySet.of(
            spark.range(0, 100 * (MAX_BITMAP_WORDS + 1), 100)
        ).having(spark.range(NUM_ROWS))
        assert (
            "Broadcast" not in get_physical_plan(matched_df)
            and matched_df.count() == NUM_ROWS / 100
        )


def create_visits_df(spark, step, owner):
    return spark.range(0, NUM_ROWS, step).selectExpr(
        "id AS visit_key", f"xxhash64(id, {owner}) AS owner_key"
    )


def test_reading_a_patched_table_does_not_shuffle_it(spark, store, shuffled):
    draft = store.begin()
    draft.replace(VISITS, create_visits_df(spark, step=1, owner=0))
    draft.patch(
        VISITS,
        create_visits_df(spark, step=20, owner=1),
        removed=create_visits_df(spark, step=10, owner=0),
    )
    snapshot = draft.commit("patch")
    count_exprs = ("count(*)", "count_if(owner_key = xxhash64(visit_key, 1))")
    counts, rows_shuffled = shuffled(
        lambda: snapshot["visits"].selectExpr(*count_exprs).first()
    )
    assert (
        counts == (NUM_ROWS - NUM_ROWS / 20, NUM_ROWS / 20)
        and rows_shuffled < NUM_ROWS / 4
    )


@pytest.mark.parametrize(
    "layout", [Layout.for_search("visit_key"), Layout(sort_by=("owner_key",))]
)
def test_lookup_of_many_sparse_keys_does_not_shuffle_table(
    spark, store, shuffled, layout
):
    table = Table("visits", VISITS.columns, layout=layout)
    draft = store.begin()
    draft.replace(table, create_visits_df(spark, step=1, owner=0))
    keys_df = create_visits_df(spark, step=10, owner=0).select("visit_key")
    row_count, rows_shuffled = shuffled(lambda: draft.read(table, only=keys_df).count())
    assert row_count == NUM_ROWS / 10 and rows_shuffled < NUM_ROWS / 10


def test_sorted_ids_compress_to_under_two_bytes_per_row(spark, store, tmp_path):
    store.begin().replace(
        STAGING_TABLES_BY_ID[ENCOUNTER_DIAGNOSES], create_diagnosis_links_df(spark)
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2 * NUM_ROWS
    )


def test_count_diagnoses_shuffles_one_row_per_encounter(spark, shuffled):
    counts_df = count_diagnoses(
        {"encounter_diagnoses": create_diagnosis_links_df(spark)}
    )
    assert shuffled(lambda: to_multiset(counts_df, "diagnosis_count")) == (
        {(9,): NUM_ROWS / 10},
        NUM_ROWS / 10,
    )


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle exchange in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_drift_report_shuffles_no_timestamps_and_full_rows_only_for_stored_facts(
    spark, small_source, small_star
):
    source = {**small_source, "encounters": small_star["staged_encounters"]}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drift_df = warehouse_drift(source, small_star)
        shuffled_columns = set().union(*get_shuffled_columns(drift_df))
    assert "old" in shuffled_columns and not shuffled_columns & {
        "new",
        "encounter_date",
        "discharge_date",
    }
    assert drift_df.isEmpty()


def test_code_lists_are_aggregated_after_single_shuffle(small_star):
    code_lists_df = _collect_code_lists(small_star, DIAGNOSIS_BRIDGE, "icd10_code")
    assert get_shuffled_columns(code_lists_df) == [
        {"encounter_key", "diagnosis_key", "diagnosis_sequence"}
    ]


@pytest.mark.parametrize(("step", "ranges"), [(2_000, BASE_RANGE_COUNT), (100_000, 20)])
def test_range_filter_uses_many_ranges_only_when_selective(spark, step, ranges):
    keys_df = spark.range(0, 2_000_000, step)
    filtered_df = keys_df.filter(build_range_filter(keys_df, "id"))
    assert (
        get_physical_plan(filtered_df).count(">=") == ranges
        and filtered_df.count() == keys_df.count()
    )


def test_unskewed_links_join_to_facts_in_single_shuffle(spark, shuffled):
    source = {"encounter_diagnoses": create_diagnosis_links_df(spark, 20_000)}
    facts_df = spark.range(2_000).selectExpr(
        "id AS encounter_id", "id + 1 AS encounter_key", "2025 AS admission_year"
    )
    dims = {
        "dim_diagnosis": spark.range(9).selectExpr(
            "id AS diagnosis_id", "id + 1 AS diagnosis_key"
        )
    }
    rows, rows_shuffled = shuffled(
        lambda: to_multiset(
            DIAGNOSIS_BRIDGE.build(source, facts_df, dims, is_even=True)
        )
    )
    assert (
        rows == to_multiset(DIAGNOSIS_BRIDGE.build(source, facts_df, dims))
        and len(rows) == 18_000
    )
    assert rows_shuffled == 20_000 + 2_000
