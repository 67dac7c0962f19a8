"""Dimensions with surrogate keys: five SCD Type 1 and two SCD Type 2.

Both types support full loads from source tables and incremental refreshes from a change batch. Members are never
deleted, surrogate keys are stable, and loads and refreshes are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from wardhouse.functions.clinical import age_band, age_on, full_name
from wardhouse.operators.joins import union_by_name
from wardhouse.operators.keys import assign_surrogate_keys
from wardhouse.operators.merge import upsert
from wardhouse.operators.versions import (
    MIN_EFFECTIVE_DATE,
    EFFECTIVE_END,
    MAX_EFFECTIVE_DATE,
    IS_CURRENT,
    EFFECTIVE_START,
    apply_scd2_changes,
)
from wardhouse.plans.policy import DEFAULT_POLICY, LoadPolicy
from wardhouse.plans.state import LoadState
from wardhouse.schema import production, star
from wardhouse.schema.star import UNKNOWN, UNKNOWN_KEY
from wardhouse.schema.table import Table
from wardhouse.sources.changes import get_latest_changes_per_load, get_daily_states
from wardhouse.sources.journal import ChangeBatch
from wardhouse.sources.store import Transaction

Transform = Callable[[DataFrame], DataFrame]

ALWAYS_VALID = {
    EFFECTIVE_START: MIN_EFFECTIVE_DATE,
    EFFECTIVE_END: MAX_EFFECTIVE_DATE,
    IS_CURRENT: True,
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(ABC):
    """Base class for SCD Type 1 and Type 2 dimensions.

    Attributes:
        table: the target dimension table.
        source: the source table in production.
        natural_key: the column that identifies a member.
        members: transforms source rows into one row per member, with the dimension's attributes.
        unknown: the non-null attributes of the Unknown member, or None if the dimension has no Unknown member.
    """

    table: Table
    source: Table
    natural_key: str
    members: Transform = _identity
    unknown: Mapping[str, object] | None = None

    @abstractmethod
    def load(
        self,
        draft: Transaction,
        rows: DataFrame,
        load_date: date,
        policy: LoadPolicy = DEFAULT_POLICY,
    ) -> None:
        """Merge a full extract of the source table as of ``load_date`` into the dimension."""

    @abstractmethod
    def refresh(self, batch: ChangeBatch) -> None:
        """Merge the rows affected by a change batch into the dimension."""

    def _incoming(self, rows: DataFrame) -> DataFrame:
        members = self.members(rows)
        return members.select(
            *(name for name in members.columns if name in self.table.columns)
        )

    def _stored(self, draft: Transaction, only: DataFrame | None = None) -> DataFrame:
        return draft.read(self.table, only).filter(col(self.table.id) != UNKNOWN_KEY)

    def _replace(self, draft: Transaction, rows: DataFrame) -> None:
        if self.unknown is not None:
            values = {self.table.id: UNKNOWN_KEY, **self.unknown}
            one_row = draft.spark.range(1, numPartitions=1)
            rows = union_by_name(
                [
                    rows,
                    one_row.select(
                        *(lit(value).alias(name) for name, value in values.items())
                    ),
                ]
            )
        draft.replace(self.table, rows)


@dataclass(frozen=True, eq=False, kw_only=True)
class Type1Dimension(Dimension):
    """SCD Type 1 dimension: one row per member with its latest attributes. Tables are small and fully rewritten."""

    def load(
        self,
        draft: Transaction,
        rows: DataFrame,
        load_date: date,
        policy: LoadPolicy = DEFAULT_POLICY,
    ) -> None:
        """Upsert members by natural key. ``load_date`` and ``policy`` are ignored."""
        self._merge(draft, rows)

    def refresh(self, batch: ChangeBatch) -> None:
        """Upsert the latest state of each changed member."""
        self._merge(batch.draft, batch.latest(self.source))

    def _merge(self, draft: Transaction, rows: DataFrame) -> None:
        key_column = self.table.id
        incoming = self._incoming(rows)
        unkeyed = incoming.withColumn(key_column, lit(None).cast("bigint"))
        merged = upsert(
            self._stored(draft), unkeyed, [self.natural_key], overwrite=incoming.columns
        )
        self._replace(
            draft,
            assign_surrogate_keys(
                merged, key_column, [self.natural_key], draft.highest_key(self.table)
            ),
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Type2Dimension(Dimension):
    """SCD Type 2 dimension: one row per member version, with the ``load_date`` on which it was created.

    Attributes:
        tracked: the attributes whose changes create a new version.
        describe: adds derived attributes that depend on the version's ``load_date``.
    """

    tracked: tuple[str, ...]
    describe: Transform = _identity

    def load(
        self,
        draft: Transaction,
        rows: DataFrame,
        load_date: date,
        policy: LoadPolicy = DEFAULT_POLICY,
    ) -> None:
        """Compare a full extract with the current versions, expiring and inserting versions as of ``load_date``."""
        existing = self._stored(draft)
        daily_states = self._incoming(rows).withColumn("load_date", lit(load_date))
        self._replace(
            draft,
            self._with_keys(
                draft, self._extend(existing, daily_states, policy), existing
            ),
        )

    def refresh(self, batch: ChangeBatch) -> None:
        """Replay the journal to rebuild the changed members' versions since their last extract, and patch the table.

        A batch may span multiple load dates or arrive out of order; the history matches that of sequential daily loads.
        """
        draft = batch.draft
        existing = self._stored(draft, only=batch.ids(self.source))
        load_state = LoadState.of(draft)
        baseline = existing.filter(
            col("load_date") <= (load_state.repaired_on or load_state.extract_date)
        )
        history = self._extend(
            baseline,
            self._incoming(get_daily_states(batch.history(self.source), self.source)),
        )
        draft.patch(self.table, self._with_keys(draft, history, existing))

    def history(
        self, rows: DataFrame, feed: DataFrame, extract_date: date
    ) -> DataFrame:
        """Build the history from an extract and its change feed, without writing it or assigning surrogate keys."""
        initial = self._incoming(rows).withColumns(
            {"load_date": lit(extract_date), EFFECTIVE_START: lit(MIN_EFFECTIVE_DATE)}
        )
        return self._extend(
            initial,
            self._incoming(
                get_daily_states(
                    get_latest_changes_per_load(feed, self.source), self.source
                )
            ),
        )

    def _extend(
        self,
        versions: DataFrame,
        daily_states: DataFrame,
        policy: LoadPolicy = DEFAULT_POLICY,
    ) -> DataFrame:
        history = apply_scd2_changes(
            versions,
            daily_states,
            self.natural_key,
            self.tracked,
            policy.backdate_first_versions,
            policy.null_safe_tracking,
        )
        return self.describe(history)

    def _with_keys(
        self, draft: Transaction, history: DataFrame, existing: DataFrame
    ) -> DataFrame:
        version_key = [self.natural_key, EFFECTIVE_START]
        with_existing_keys = history.join(
            existing.select(*version_key, self.table.id), version_key, "left"
        )
        return assign_surrogate_keys(
            with_existing_keys,
            self.table.id,
            version_key,
            draft.highest_key(self.table),
        )


def _derive_encounter_types(encounters: DataFrame) -> DataFrame:
    codes = (
        encounters.select(col("encounter_type").alias("encounter_type_code"))
        .dropna()
        .distinct()
    )
    return codes.withColumn(
        "encounter_type_description", concat("encounter_type_code", lit(" Encounter"))
    )


def _with_provider_name(providers: DataFrame) -> DataFrame:
    return providers.withColumn("provider_name", full_name())


def _with_age(versions: DataFrame) -> DataFrame:
    age = age_on("load_date")
    return versions.withColumns({"age": age, "age_group": age_band(age)})


SPECIALTY = Type1Dimension(
    table=star.DIM_SPECIALTY,
    source=production.SPECIALTIES,
    natural_key="specialty_id",
    unknown={"specialty_name": UNKNOWN},
)
DEPARTMENT = Type1Dimension(
    table=star.DIM_DEPARTMENT,
    source=production.DEPARTMENTS,
    natural_key="department_id",
    unknown={"department_name": UNKNOWN},
)
ENCOUNTER_TYPE = Type1Dimension(
    table=star.DIM_ENCOUNTER_TYPE,
    source=production.ENCOUNTERS,
    natural_key="encounter_type_code",
    members=_derive_encounter_types,
    unknown={"encounter_type_code": UNKNOWN, "encounter_type_description": UNKNOWN},
)
DIAGNOSIS = Type1Dimension(
    table=star.DIM_DIAGNOSIS,
    source=production.DIAGNOSIS_CODES,
    natural_key="diagnosis_id",
)
PROCEDURE = Type1Dimension(
    table=star.DIM_PROCEDURE,
    source=production.PROCEDURE_CODES,
    natural_key="procedure_id",
)

# Date of birth is not tracked, so a correction only appears in the next version. Age is as of the version's load date.
PATIENT = Type2Dimension(
    table=star.DIM_PATIENT,
    source=production.PATIENTS,
    natural_key="patient_id",
    tracked=("first_name", "last_name", "gender", "mrn"),
    describe=_with_age,
    unknown={"age_group": UNKNOWN, **ALWAYS_VALID},
)
# Specialty and department are foreign keys on the fact table, so changing them does not create a new version.
PROVIDER = Type2Dimension(
    table=star.DIM_PROVIDER,
    source=production.PROVIDERS,
    natural_key="provider_id",
    tracked=("provider_name", "credential"),
    members=_with_provider_name,
    unknown={"provider_name": UNKNOWN, **ALWAYS_VALID},
)

DIMENSIONS = (
    PATIENT,
    PROVIDER,
    SPECIALTY,
    DEPARTMENT,
    ENCOUNTER_TYPE,
    DIAGNOSIS,
    PROCEDURE,
)
