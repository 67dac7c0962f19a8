from datetime import date

import pytest
from pyspark import TaskContext

from tests.support.rows import to_multiset, create_df, collect_tuples, production
from tests.support.small_hospital import LOAD_DATE, upsert_small_hospital
from wardhouse.errors import IntegrityError, LoadOrderError
from wardhouse.operators.versions import (
    MIN_EFFECTIVE_DATE,
    EFFECTIVE_END,
    MAX_EFFECTIVE_DATE,
    EFFECTIVE_START,
)
from wardhouse.plans.business_keys import load_patients_by_mrn
from wardhouse.plans.calendar import get_event_dates, extend_date_spine
from wardhouse.plans.fact import MEASURES, register_encounters
from wardhouse.plans.load import FullLoad, load_warehouse
from wardhouse.plans.policy import LEGACY_POLICY
from wardhouse.schema.production import PATIENTS
from wardhouse.schema.star import (
    DIM_PATIENT,
    DIM_SPECIALTY,
    FACT_ENCOUNTERS,
    STAR_TABLES,
)

APRIL = date(2025, 4, 1)


def test_link_joins_do_not_fan_out_measures(small_star):
    facts_df = (
        small_star["fact_encounters"]
        .filter("encounter_id IN (1, 4, 6)")
        .orderBy("encounter_id")
    )
    assert collect_tuples(
        facts_df, *MEASURES, "discharge_date_key", "is_readmission_candidate"
    ) == [
        (2, 2, 200, 300, 4, 20250105, True),
        (1, 1, 50, 80, 2, 20250112, True),
        (0, 0, 0, 0, None, None, True),
    ]


def test_tables_match_declared_schemas_and_are_queryable_with_sql(spark, small_star):
    small_star.create_views()
    for table in STAR_TABLES:
        assert spark.table(table.name).dtypes == list(table.types.items())
    assert spark.sql("SELECT count(*) FROM dim_date").first()[0] == 13


def test_full_load_is_idempotent(small_store, small_source, small_star):
    reloaded_star = load_warehouse(small_store, small_source, APRIL)
    for table in STAR_TABLES:
        assert to_multiset(reloaded_star[table.name]) == to_multiset(
            small_star[table.name]
        )


def test_interrupted_reload_is_not_published_and_rerun_adds_one_scd2_version(
    spark, small_store, small_star
):
    updated_source = production(
        spark,
        upsert_small_hospital(patients=[(2, "Ed", "Elm", "1955-06-01", "M", "M2")]),
    )
    FullLoad(small_store, updated_source, APRIL).write_dimensions()
    assert to_multiset(small_store.latest()["dim_patient"]) == to_multiset(
        small_star["dim_patient"]
    )

    star = load_warehouse(small_store, updated_source, APRIL)
    versions_df = star["dim_patient"].filter("patient_id = 2")
    assert to_multiset(
        versions_df, "gender", EFFECTIVE_START, EFFECTIVE_END
    ) == to_multiset(
        [(None, MIN_EFFECTIVE_DATE, APRIL), ("M", APRIL, MAX_EFFECTIVE_DATE)]
    )
    as_of_admission_df = star["fact_encounters"].join(versions_df, "patient_key")
    assert to_multiset(as_of_admission_df, "encounter_id", "gender") == to_multiset(
        [(4, None), (5, None), (6, "M")]
    )


def test_task_retries_do_not_change_rows_or_keys(store, small_source, small_star):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    encounters_df = small_source["encounters"].repartition(2)
    flaky_source = {
        **small_source,
        "encounters": encounters_df.mapInArrow(
            fail_on_first_attempt, encounters_df.schema
        ),
    }
    star = load_warehouse(store, flaky_source, LOAD_DATE)
    for table in STAR_TABLES:
        assert to_multiset(star[table.name]) == to_multiset(small_star[table.name])
    assert star.rows_written == small_star.rows_written


def test_rejects_out_of_order_extract(small_store, small_source):
    with pytest.raises(LoadOrderError, match="has reached 2025-03-01"):
        load_warehouse(small_store, small_source, date(2025, 2, 28))


def test_load_with_unique_key_violation_is_not_published(spark, store):
    duplicate_id_source = production(
        spark, {"specialties": [(1, "a", "A"), (1, "b", "B")]}
    )
    with pytest.raises(
        IntegrityError, match=r"dim_specialty\(specialty_id\) unique: broken by 2 rows"
    ):
        load_warehouse(store, duplicate_id_source, LOAD_DATE, [DIM_SPECIALTY])
    assert store.versions() == []


def test_legacy_policy_drops_historical_encounters_and_ignores_changes_from_null(
    spark, store, small_source
):
    first_load = load_warehouse(
        store, small_source, LOAD_DATE, [FACT_ENCOUNTERS], LEGACY_POLICY
    )
    assert collect_tuples(first_load["fact_encounters"], "encounter_id") == [(6,)]

    rows = upsert_small_hospital(
        patients=[(2, "Ed", "Elm", "1955-06-01", "M", "M2")],
        encounters=[(6, 2, 11, "ER", "2025-04-01 00:00", "2025-04-03 09:00", 1)],
    )
    second_load = load_warehouse(
        store,
        production(spark, rows),
        date(2025, 4, 4),
        [FACT_ENCOUNTERS],
        LEGACY_POLICY,
    )
    assert to_multiset(second_load["dim_patient"]) == to_multiset(
        first_load["dim_patient"]
    )
    columns = ("length_of_stay_days", "discharge_date_key", "is_readmission_candidate")
    assert collect_tuples(second_load["fact_encounters"], *columns) == [(2, None, True)]


def test_scd2_version_stores_age_as_of_load_date(spark, store):
    def load_patient(last_name, load_date):
        source = production(
            spark, {"patients": [(1, "Di", last_name, "2000-02-29", "F", "M1")]}
        )
        return load_warehouse(store, source, load_date, [DIM_PATIENT])

    load_patient("Dale", date(2018, 2, 28))
    versions_df = load_patient("Dune", date(2018, 3, 1))["dim_patient"]
    assert to_multiset(versions_df, "last_name", "age", "age_group") == to_multiset(
        [("Dale", 17, "Child"), ("Dune", 18, "Adult"), (None, None, "Unknown")]
    )


def test_new_encounters_get_higher_surrogate_keys_and_existing_keys_are_stable(
    spark, store
):
    key_maps = []
    for ids in (range(50), range(25, 80), range(80)):
        draft = store.begin()
        register_encounters(draft, create_df(spark, "encounter_id bigint", zip(ids)))
        key_maps.append(
            dict(
                collect_tuples(
                    draft.commit("keys")["encounter_keys"],
                    "encounter_id",
                    "encounter_key",
                )
            )
        )
    first, second, third = key_maps
    assert first.items() <= second.items() and second == third
    assert min(second[new_id] for new_id in range(50, 80)) > max(first.values())


def test_date_spine_is_written_once_then_only_extended(spark, store, small_source):
    early_claim_source = production(
        spark, {"billing": [(1, None, None, None, "2009-12-30", None)]}
    )
    for source in (small_source, small_source, early_claim_source):
        draft = store.begin()
        extend_date_spine(draft, get_event_dates(source))
        draft.commit("calendar")
    assert [
        store.at(version).rows_written.get("date_spine", 0)
        for version in store.versions()
    ] == [9496, 0, 2]


def test_load_writes_date_spine(small_star):
    assert small_star["date_spine"].count() == 9496


def test_patients_without_mrn_are_quarantined(spark, store):
    rows = [
        (patient_id, "Di", "Dale", None, None, mrn)
        for patient_id, mrn in enumerate(["M1", "M1", "", None])
    ]
    snapshot = load_patients_by_mrn(store, create_df(spark, PATIENTS, rows), LOAD_DATE)
    assert collect_tuples(
        snapshot["dim_patient_by_mrn"].filter("patient_key > 0"), "mrn", "patient_id"
    ) == [("M1", 1)]
    assert to_multiset(snapshot["patients_without_mrn"], "patient_id") == to_multiset(
        [(2,), (3,)]
    )
