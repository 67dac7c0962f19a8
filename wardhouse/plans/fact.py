"""The encounter fact table, at a grain of one row per encounter with an admission time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, size, to_date, year

from wardhouse.functions.clinical import (
    has_admission_time,
    is_inpatient,
    length_of_stay_days,
)
from wardhouse.functions.dates import date_key
from wardhouse.functions.measures import zero_if_null
from wardhouse.operators.joins import having_keys, lacking_keys
from wardhouse.operators.keys import assign_surrogate_keys
from wardhouse.operators.merge import upsert
from wardhouse.plans.lookups import has_unknown_key, resolve_keys
from wardhouse.plans.policy import DEFAULT_POLICY, LoadPolicy
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import materialize
from wardhouse.schema.production import ENCOUNTERS
from wardhouse.schema.star import FACT_ENCOUNTERS
from wardhouse.schema.table import Layout, Table, Tables
from wardhouse.sources.store import Transaction

DETAIL_MEASURES = (
    "diagnosis_count",
    "procedure_count",
    "total_allowed_amount",
    "total_claim_amount",
)
MEASURES = (*DETAIL_MEASURES, "length_of_stay_days")

ENCOUNTER_KEYS = Table(
    "encounter_keys",
    {"encounter_key": "bigint", "encounter_id": "bigint"},
    has_surrogate_key=True,
    layout=Layout.for_search("encounter_id"),
)
"""Append-only surrogate key map, so an encounter that is removed from the fact table and re-added keeps its key."""

UNDATED_ENCOUNTERS = Table(
    "undated_encounters", ENCOUNTERS.columns, layout=Layout.for_search("encounter_id")
)
"""Encounters quarantined until they have an admission time."""


def register_encounters(draft: Transaction, encounters: DataFrame) -> None:
    """Assign each new ``encounter_id`` a surrogate key above the current maximum. The ids must be distinct."""
    ids = encounters.select("encounter_id")
    new_ids = lacking_keys(
        ids, draft.read(ENCOUNTER_KEYS, only=ids).select("encounter_id")
    )
    unkeyed = new_ids.withColumn("encounter_key", lit(None).cast("bigint"))
    max_key = draft.highest_key(ENCOUNTER_KEYS)
    draft.append(
        ENCOUNTER_KEYS,
        assign_surrogate_keys(
            unkeyed, "encounter_key", ["encounter_id"], above=max_key
        ),
    )


def aggregate_bill_totals(billing: DataFrame) -> DataFrame:
    """Sum allowed and claim amounts per ``encounter_id`` over bills of any status; null if all amounts are null."""
    return billing.groupBy("encounter_id").agg(
        F.sum("allowed_amount").alias("total_allowed_amount"),
        F.sum("claim_amount").alias("total_claim_amount"),
    )


def count_diagnoses(source: Tables) -> DataFrame:
    """Count distinct diagnosis ids per ``encounter_id``, including ids missing from the code table."""
    return _count_distinct_codes(
        source["encounter_diagnoses"], "diagnosis_id", "diagnosis_count"
    )


def count_procedures(source: Tables) -> DataFrame:
    """Count distinct procedure ids per ``encounter_id``, including ids missing from the code table."""
    return _count_distinct_codes(
        source["encounter_procedures"], "procedure_id", "procedure_count"
    )


def with_detail_measures(encounters: DataFrame, source: Tables) -> DataFrame:
    """Add code counts and bill totals, leaving nulls where an encounter has no detail values to aggregate.

    Each detail table is aggregated to one row per encounter before the join to avoid fan-out. Joining first would
    count every bill once per combination of diagnosis and procedure.
    """
    for measures in (
        count_diagnoses(source),
        count_procedures(source),
        aggregate_bill_totals(source["billing"]),
    ):
        encounters = encounters.join(measures, "encounter_id", "left")
    return encounters


def build_fact_rows(encounters: DataFrame) -> DataFrame:
    """Build fact rows from encounters with an admission date, surrogate key, dimension keys and detail measures."""
    derived_columns = {
        "date_key": date_key("encounter_date"),
        "discharge_date_key": date_key("discharge_date"),
        "length_of_stay_days": length_of_stay_days(),
        "is_readmission_candidate": is_inpatient(),
        "admission_year": year("encounter_date"),
        **{name: zero_if_null(name) for name in DETAIL_MEASURES},
    }
    return FACT_ENCOUNTERS.conform(encounters.withColumns(derived_columns))


def find_deleted_encounters(
    draft: Transaction, source: Tables, scratch_dir: Folder
) -> DataFrame:
    """Return the ``encounter_key`` of each existing fact row whose encounter was deleted from the source.

    The keys are materialized so that Spark has an accurate size estimate and can join on them without a shuffle.
    """
    existing = draft.parent.read(FACT_ENCOUNTERS)
    deleted_keys = lacking_keys(
        existing, source["encounters"].select("encounter_id")
    ).select("encounter_key")
    return (
        materialize(deleted_keys, scratch_dir)
        if FACT_ENCOUNTERS.name in draft.parent
        else deleted_keys
    )


def load_facts(
    draft: Transaction,
    source: Tables,
    deleted_keys: DataFrame,
    policy: LoadPolicy = DEFAULT_POLICY,
) -> None:
    """Merge a full source extract into the fact table, retaining existing rows for ``deleted_keys``.

    The transaction must already contain the dimensions and the encounter surrogate keys.
    """
    # Facts do not need the time of day, and casting to dates greatly reduces the size of downstream shuffles.
    date_columns = {
        name: to_date(name) for name in ("encounter_date", "discharge_date")
    }
    dated_encounters = (
        source["encounters"].filter(has_admission_time()).withColumns(date_columns)
    )
    resolved = resolve_keys(
        dated_encounters, draft, source["providers"], policy.business_keys
    )
    facts = build_fact_rows(
        with_detail_measures(
            resolved.join(draft[ENCOUNTER_KEYS.name], "encounter_id"), source
        )
    )
    existing = draft.read(FACT_ENCOUNTERS)
    if not policy.keep_unresolved:
        facts = facts.filter(~has_unknown_key())
    if policy.refresh_keys:
        merged = facts.unionByName(having_keys(existing, deleted_keys))
    else:
        merged = upsert(existing, facts, ["encounter_id"], overwrite=MEASURES)
    draft.replace(FACT_ENCOUNTERS, merged)


def _count_distinct_codes(
    links: DataFrame, code_column: str, output_column: str
) -> DataFrame:
    """Count distinct codes per encounter. ``collect_set`` shuffles codes once, where ``countDistinct`` would twice."""
    return links.groupBy("encounter_id").agg(
        size(collect_set(code_column)).alias(output_column)
    )
