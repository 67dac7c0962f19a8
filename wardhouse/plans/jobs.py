"""Job entry points that load or refresh star schema tables from an input folder and return the results."""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
)

from wardhouse.functions.measures import sum_amounts, zero_if_null
from wardhouse.operators.joins import union_by_name
from wardhouse.operators.merge import UNCHANGED, UPDATED
from wardhouse.operators.versions import EFFECTIVE_START
from wardhouse.plans import business_keys, legacy
from wardhouse.plans.bridges import DIAGNOSIS_BRIDGE, PROCEDURE_BRIDGE, Bridge
from wardhouse.plans.calendar import DATE_SPINE, get_event_dates, extend_date_spine
from wardhouse.plans.dimensions import (
    DEPARTMENT,
    DIAGNOSIS,
    ENCOUNTER_TYPE,
    PATIENT,
    PROCEDURE,
    PROVIDER,
    SPECIALTY,
    Dimension,
)
from wardhouse.plans.fact import ENCOUNTER_KEYS, MEASURES, register_encounters
from wardhouse.plans.load import PUBLISHED_TABLES, FullLoad, load_warehouse
from wardhouse.plans.natural_ids import facts_by_natural_id, links_by_natural_id
from wardhouse.plans.point_in_time import get_versions_at_admission
from wardhouse.plans.policy import LoadPolicy
from wardhouse.plans.refresh import refresh_warehouse
from wardhouse.plans.repair import REPAIRABLE_DIMENSIONS, repair_late_dimensions
from wardhouse.quality.warehouse import exclude_unknown_member
from wardhouse.schema.production import ENCOUNTER_DETAILS, ENCOUNTERS
from wardhouse.schema.star import (
    BRIDGE_TABLES,
    DIM_DATE,
    FACT_ENCOUNTERS,
    STAR_TABLES,
    UNKNOWN_KEY,
)
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.changes import (
    SUPERSEDED_BY_EXTRACT,
    get_valid_changes,
    get_latest_state,
)
from wardhouse.sources.extract import read_extract, read_feed, read_verified_extract
from wardhouse.sources.journal import REJECTED_CHANGES
from wardhouse.sources.store import Snapshot
from wardhouse.workspace import (
    EARLY_RELOAD_DATE,
    EXTRACT_DATE,
    MONTH_ENDS,
    RELOAD_DATE,
    create_scratch_store,
    build_updated_extract,
    branch_warehouse,
)


def warehouse_load(
    spark: SparkSession, folder: str, load_date: date = EXTRACT_DATE
) -> DataFrame:
    """Run the initial full load, register its tables as views, and return row counts for the eleven star tables."""
    store = create_scratch_store(spark, "warehouse")
    load_warehouse(store, read_verified_extract(spark, folder), load_date).create_views(
        PUBLISHED_TABLES
    )

    def count_rows(table: Table) -> DataFrame:
        is_unknown = (
            f"{table.id} = {UNKNOWN_KEY}" if table.has_surrogate_key else "false"
        )
        return spark.table(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"count_if(NOT {is_unknown}) AS row_count",
            f"count_if({is_unknown}) AS unknown_rows",
        )

    return union_by_name(map(count_rows, STAR_TABLES))


def warehouse_reload(
    spark: SparkSession, folder: str, reload_date: date = RELOAD_DATE
) -> DataFrame:
    """Simulate an interrupted reload from newer data, a restart and a rerun; compare row counts and surrogate keys."""
    store = branch_warehouse(spark, folder, "reload")
    before = store.latest()
    updated_extract = build_updated_extract(spark, folder)

    FullLoad(store, updated_extract, reload_date, refreshable=False).write_dimensions()
    load_warehouse(store, updated_extract, reload_date, refreshable=False)
    after = load_warehouse(store, updated_extract, reload_date, refreshable=False)

    def compare_keys(table: Table) -> DataFrame:
        (unique_key,) = table.unique
        old_keys = exclude_unknown_member(before, table).selectExpr(
            *unique_key, f"{table.id} AS old_key"
        )
        new_keys = exclude_unknown_member(after, table).selectExpr(
            *unique_key, f"{table.id} AS new_key"
        )
        return old_keys.join(new_keys, list(unique_key), "full").selectExpr(
            f"'{table.name}' AS table_name",
            "count(old_key) AS rows_before",
            "count(new_key) AS rows_after",
            "count_if(old_key <> new_key) AS keys_moved",
        )

    dimensions = (SPECIALTY, DEPARTMENT, DIAGNOSIS, PROCEDURE, PATIENT, PROVIDER)
    return union_by_name(
        map(
            compare_keys,
            [*(dimension.table for dimension in dimensions), FACT_ENCOUNTERS],
        )
    )


def incremental_load(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Apply the change feed in one batch per cutoff and one for the remainder; return the fact table."""
    store = branch_warehouse(spark, folder, "incremental")
    feed = read_feed(spark, folder)
    for cutoff in (*cutoffs, None):
        refresh_warehouse(store, feed, cutoff)
    return facts_by_natural_id(store.latest()).drop(
        "encounter_key", "is_readmission_candidate"
    )


def refresh_after_reload(
    spark: SparkSession, folder: str, reload_date: date = EARLY_RELOAD_DATE
) -> DataFrame:
    """Reload, then resume the change feed; return facts with their revenue at reload and superseded change counts."""
    store = branch_warehouse(spark, folder, "reload-and-refresh")
    reloaded = load_warehouse(
        store,
        build_updated_extract(spark, folder, to_date("update_date") < reload_date),
        reload_date,
    )
    refreshed = refresh_warehouse(
        store, read_feed(spark, folder).filter(col("load_date") > reload_date)
    )

    reloaded_amounts = reloaded[FACT_ENCOUNTERS.name].selectExpr(
        "encounter_id", "total_allowed_amount AS reloaded_allowed_amount"
    )
    is_encounter_change = col("source_table").isin(
        [table.name for table in (ENCOUNTERS, *ENCOUNTER_DETAILS)]
    )
    superseded = refreshed.read(REJECTED_CHANGES).filter(
        is_encounter_change & (col("reason") == SUPERSEDED_BY_EXTRACT)
    )
    return (
        facts_by_natural_id(refreshed)
        .join(reloaded_amounts, "encounter_id", "left")
        .join(superseded.groupBy("encounter_id").count(), "encounter_id", "left")
        .select(
            *("encounter_id", "date_key", "discharge_date_key"),
            *("patient_id", "provider_id", "department_id", "specialty_id"),
            *(
                "diagnosis_count",
                "procedure_count",
                "total_allowed_amount",
                "reloaded_allowed_amount",
            ),
            zero_if_null("count").alias("overtaken_changes"),
        )
    )


def fact_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Load the encounter fact table and its dimensions, and return the facts with their natural keys."""
    return facts_by_natural_id(_run_initial_load(spark, folder, FACT_ENCOUNTERS))


def fact_encounters_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts the legacy SQL load would produce, with both fan-out-inflated and correct totals."""
    return legacy.build_legacy_facts(read_extract(spark, folder))


def legacy_revenue_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the legacy SQL load's revenue with the correct revenue, by month."""
    return legacy.legacy_revenue_gap(read_extract(spark, folder))


def fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact and bridge tables partitioned by admission year, and summarize each stored partition."""
    star = _run_initial_load(spark, folder, *STAR_TABLES)
    combined = union_by_name(
        [
            star[FACT_ENCOUNTERS.name].select(
                "admission_year", "date_key", "total_allowed_amount"
            ),
            star[DIAGNOSIS_BRIDGE.table.name].select("admission_year", "diagnosis_key"),
            star[PROCEDURE_BRIDGE.table.name].select("admission_year", "procedure_key"),
        ]
    )
    return combined.groupBy(col("admission_year").alias("year")).agg(
        count("date_key").alias("encounters"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        sum_amounts("total_allowed_amount").alias("total_allowed_amount"),
        count("diagnosis_key").alias("diagnosis_links"),
        count("procedure_key").alias("procedure_links"),
    )


def fact_refresh(
    spark: SparkSession, folder: str, reload_date: date = RELOAD_DATE
) -> DataFrame:
    """Upsert the fact table, updating only the five measures of existing rows, and report each row's merge action."""
    store = branch_warehouse(spark, folder, "fact-refresh", without=BRIDGE_TABLES)
    before = store.latest()
    measures_only = LoadPolicy(refresh_keys=False)
    after = load_warehouse(
        store,
        build_updated_extract(spark, folder),
        reload_date,
        [FACT_ENCOUNTERS],
        measures_only,
    )
    actions = after.changes_since(before, FACT_ENCOUNTERS).select(
        "encounter_key", "action"
    )
    return (
        after[FACT_ENCOUNTERS.name]
        .join(actions, "encounter_key", "left")
        .select(
            "encounter_id",
            "date_key",
            "discharge_date_key",
            "is_readmission_candidate",
            *MEASURES,
            "action",
        )
        .fillna({"action": UNCHANGED})
    )


def bridge_encounter_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the diagnosis bridge and the tables it references, and return its rows with their natural keys."""
    return links_by_natural_id(
        _run_initial_load(spark, folder, DIAGNOSIS_BRIDGE.table), DIAGNOSIS_BRIDGE
    )


def bridge_encounter_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Load the procedure bridge and the tables it references, and return its rows with their natural keys."""
    return links_by_natural_id(
        _run_initial_load(spark, folder, PROCEDURE_BRIDGE.table), PROCEDURE_BRIDGE
    )


def bridge_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to the warehouse and return the bridge rows that were inserted, updated or deleted."""
    store = branch_warehouse(spark, folder, "bridge-refresh")
    before = store.latest()
    after = refresh_warehouse(store, read_feed(spark, folder))

    def get_bridge_changes(name: str, bridge: Bridge) -> DataFrame:
        code_dimension = bridge.codes
        value_column = bridge.own_columns[0]
        only_partition_changed = expr(
            f"action = '{UPDATED}' AND old.{value_column} <=> new.{value_column}"
        )
        return (
            after.changes_since(before, bridge.table)
            .filter(~only_partition_changed)
            .join(after[code_dimension.table.name], code_dimension.table.id)
            .join(after[ENCOUNTER_KEYS.name], "encounter_key")
            .selectExpr(
                f"'{name}' AS bridge",
                "encounter_id",
                f"{code_dimension.natural_key} AS code_id",
                "action",
                f"old.{value_column} AS old_value",
                f"new.{value_column} AS new_value",
            )
        )

    return union_by_name(
        [
            get_bridge_changes("diagnosis", DIAGNOSIS_BRIDGE),
            get_bridge_changes("procedure", PROCEDURE_BRIDGE),
        ]
    )


def late_dimension_repair(
    spark: SparkSession, folder: str, load_date: date = RELOAD_DATE
) -> DataFrame:
    """Load late-arriving dimension rows, repair unresolved fact keys, and list every previously failed lookup."""
    store = branch_warehouse(spark, folder, "repair")
    keys = [dimension.table.id for dimension in REPAIRABLE_DIMENSIONS]
    unresolved_facts = (
        store.latest()[FACT_ENCOUNTERS.name]
        .filter(least(*keys) == UNKNOWN_KEY)
        .select("encounter_id", *keys)
    )
    source = ChainMap(
        {"encounters": read_extract(spark, folder)["encounters"]},
        _read_latest_state(spark, folder),
    )
    repaired_facts = facts_by_natural_id(
        repair_late_dimensions(store, source, load_date)
    )
    lookups = [
        struct(
            lit(dimension.table.name.removeprefix("dim_")).alias("dimension"),
            col(dimension.table.id).alias("first_key"),
            col(dimension.natural_key).alias("resolved_id"),
        )
        for dimension in REPAIRABLE_DIMENSIONS
    ]
    return (
        unresolved_facts.join(repaired_facts, "encounter_id")
        .select("encounter_id", inline(array(*lookups)))
        .filter(col("first_key") == UNKNOWN_KEY)
        .select(
            "encounter_id",
            "dimension",
            isnotnull("resolved_id").alias("repaired"),
            "resolved_id",
        )
    )


def surrogate_keys(
    spark: SparkSession, folder: str, cutoff: date = MONTH_ENDS[-1]
) -> DataFrame:
    """Assign encounter keys for the extract, the feed through ``cutoff`` and the remainder; show they are stable."""
    store = create_scratch_store(spark, "keys")
    changes = get_valid_changes(read_feed(spark, folder), ENCOUNTERS)
    batches = [
        read_extract(spark, folder)["encounters"],
        changes.filter(col("load_date") <= cutoff).select("encounter_id").distinct(),
        changes.filter(col("load_date") > cutoff).select("encounter_id").distinct(),
    ]
    key_snapshots = []
    for load_number, encounters in enumerate(batches, start=1):
        txn = store.begin()
        register_encounters(txn, encounters)
        key_snapshots.append(
            txn.commit("register encounters")[ENCOUNTER_KEYS.name].withColumn(
                "load", lit(load_number)
            )
        )

    return (
        union_by_name(key_snapshots)
        .groupBy("encounter_id")
        .agg(
            F.min("load").alias("load_number"),
            min_by("encounter_key", "load").alias("assigned_key"),
            max_by("encounter_key", "load").alias("encounter_key"),
        )
    )


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension from the extract, then reload it from the latest source state."""
    initial = _run_initial_load(spark, folder, DIM_DATE)
    return load_warehouse(
        initial.store, _read_latest_state(spark, folder), RELOAD_DATE, [DIM_DATE]
    )[DIM_DATE.name]


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Write a contiguous date spine that covers every date in the extract."""
    txn = create_scratch_store(spark, "calendar").begin()
    extend_date_spine(txn, get_event_dates(read_extract(spark, folder)))
    return txn.commit("extend calendar")[DATE_SPINE.name]


def dim_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Load the specialty dimension and apply the change feed as SCD Type 1 updates."""
    return _get_members_with_initial_keys(
        SPECIALTY, *_load_and_refresh(spark, folder, SPECIALTY)
    )


def dim_department(spark: SparkSession, folder: str) -> DataFrame:
    """Load the department dimension and apply the change feed as SCD Type 1 updates."""
    return _get_members_with_initial_keys(
        DEPARTMENT, *_load_and_refresh(spark, folder, DEPARTMENT)
    )


def dim_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Load the diagnosis dimension and apply the change feed as SCD Type 1 updates."""
    return _get_members_with_initial_keys(
        DIAGNOSIS, *_load_and_refresh(spark, folder, DIAGNOSIS)
    )


def dim_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Load the procedure dimension and apply the change feed as SCD Type 1 updates."""
    return _get_members_with_initial_keys(
        PROCEDURE, *_load_and_refresh(spark, folder, PROCEDURE)
    )


def dim_encounter_type(spark: SparkSession, folder: str) -> DataFrame:
    """Load the encounter type dimension from the extract, then reload it from the latest source state."""
    initial = _run_initial_load(spark, folder, ENCOUNTER_TYPE.table)
    reloaded = load_warehouse(
        initial.store,
        _read_latest_state(spark, folder),
        RELOAD_DATE,
        [ENCOUNTER_TYPE.table],
    )
    return _get_members_with_initial_keys(ENCOUNTER_TYPE, initial, reloaded)


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Load the patient dimension and build its SCD Type 2 history from all daily loads."""
    return _get_dimension_versions(
        PATIENT, _load_and_refresh(spark, folder, PATIENT)[1]
    )


def dim_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Load the provider dimension and build its SCD Type 2 history from all daily loads."""
    return _get_dimension_versions(
        PROVIDER, _load_and_refresh(spark, folder, PROVIDER)[1]
    )


def dim_patient_by_mrn(
    spark: SparkSession, folder: str, reload_date: date = RELOAD_DATE
) -> DataFrame:
    """Build SCD Type 2 patient history keyed by MRN, from the extract and then from the latest source state."""
    store = create_scratch_store(spark, "patients-by-mrn")
    business_keys.load_patients_by_mrn(
        store, read_extract(spark, folder)["patients"], EXTRACT_DATE
    )
    reloaded = business_keys.load_patients_by_mrn(
        store, _read_latest_state(spark, folder)["patients"], reload_date
    )
    return _get_dimension_versions(business_keys.PATIENT_BY_MRN, reloaded)


def business_key_load(
    spark: SparkSession,
    folder: str,
    cutoff: date = MONTH_ENDS[-1],
    reload_date: date = RELOAD_DATE,
) -> DataFrame:
    """Load and twice reload a warehouse keyed by MRN and specialty code; return facts with dimension attributes."""
    store = create_scratch_store(spark, "business-keys")
    policy = LoadPolicy(business_keys=True)
    load_warehouse(
        store, read_verified_extract(spark, folder), EXTRACT_DATE, policy=policy
    )
    load_warehouse(
        store,
        build_updated_extract(spark, folder, col("load_date") <= cutoff),
        cutoff,
        policy=policy,
    )
    star = load_warehouse(
        store, build_updated_extract(spark, folder), reload_date, policy=policy
    )
    return (
        star[FACT_ENCOUNTERS.name]
        .drop("patient_id")
        .join(exclude_unknown_member(star, PATIENT.table), "patient_key", "left")
        .join(star[SPECIALTY.table.name], "specialty_key")
        .selectExpr(
            "encounter_id",
            "mrn",
            f"{EFFECTIVE_START} AS patient_version_start",
            "patient_id AS matched_patient_id",
            "specialty_code",
            "specialty_name",
            "total_allowed_amount",
        )
    )


def business_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each encounter's patient by MRN and its specialty by code."""
    return business_keys.resolve_business_keys(read_extract(spark, folder))


def point_in_time_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Join each encounter to the patient and provider versions in effect at admission."""
    return get_versions_at_admission(
        read_extract(spark, folder), read_feed(spark, folder), EXTRACT_DATE
    )


def _read_latest_state(spark: SparkSession, folder: str) -> Tables:
    return get_latest_state(read_extract(spark, folder), read_feed(spark, folder))


def _run_initial_load(
    spark: SparkSession, folder: str, *tables: Table, refreshable: bool = False
) -> Snapshot:
    store = create_scratch_store(spark, "warehouse")
    return load_warehouse(
        store,
        read_extract(spark, folder),
        EXTRACT_DATE,
        tables,
        refreshable=refreshable,
    )


def _load_and_refresh(
    spark: SparkSession, folder: str, dimension: Dimension
) -> tuple[Snapshot, Snapshot]:
    initial = _run_initial_load(spark, folder, dimension.table, refreshable=True)
    return initial, refresh_warehouse(initial.store, read_feed(spark, folder))


def _get_members_with_initial_keys(
    dimension: Dimension, initial: Snapshot, latest: Snapshot
) -> DataFrame:
    """Return an SCD Type 1 dimension's members, each with its surrogate key from the initial load, if any."""
    natural_key = dimension.natural_key
    surrogate_key = dimension.table.id
    initial_keys = exclude_unknown_member(initial, dimension.table).selectExpr(
        natural_key, f"{surrogate_key} AS first_load_key"
    )
    attributes = [
        name
        for name in dimension.table.columns
        if name not in (natural_key, surrogate_key)
    ]
    members = exclude_unknown_member(latest, dimension.table).join(
        initial_keys, natural_key, "left"
    )
    return members.select(natural_key, surrogate_key, "first_load_key", *attributes)


def _get_dimension_versions(dimension: Dimension, star: Snapshot) -> DataFrame:
    """Return an SCD Type 2 dimension's rows, with the natural key and effective start columns first."""
    key_columns = (dimension.natural_key, EFFECTIVE_START)
    other_columns = [
        name
        for name in dimension.table.columns
        if name not in (*key_columns, "load_date")
    ]
    return exclude_unknown_member(star, dimension.table).select(
        *key_columns, *other_columns
    )
