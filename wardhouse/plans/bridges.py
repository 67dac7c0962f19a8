"""Bridge tables that link each encounter fact to its diagnoses and procedures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number

from wardhouse.functions.dates import date_key
from wardhouse.operators.joins import lacking_keys
from wardhouse.operators.ranges import compute_key_histogram
from wardhouse.plans.dimensions import DIAGNOSIS, PROCEDURE, Dimension
from wardhouse.schema.production import ENCOUNTER_DIAGNOSES, ENCOUNTER_PROCEDURES
from wardhouse.schema.star import BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES, FACT_ENCOUNTERS
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.store import Transaction, Snapshot

MAX_COLLECTED_LINKS = 1 << 22
"""Skew threshold: the maximum links per histogram bin that may be shuffled to one task before deduplication."""


@dataclass(frozen=True, eq=False)
class Bridge:
    """A bridge table with one row per fact and known code. Source links are deduplicated by highest link id.

    Attributes:
        table: the target bridge table.
        links: the source link table.
        codes: the code dimension.
        detail: the link attribute column carried over from the source.
        attributes: returns the bridge columns derived from ``detail``.
    """

    table: Table
    links: Table
    codes: Dimension
    detail: str
    attributes: Callable[[], dict[str, Column]]

    @property
    def own_columns(self) -> list[str]:
        """The bridge's attribute columns, excluding key and partition columns."""
        return [
            name
            for name in self.table.columns
            if name not in (*self.table.key, self.table.layout.folders_by)
        ]

    def build(
        self,
        source: Tables,
        facts: DataFrame,
        warehouse: Snapshot,
        is_even: bool = False,
    ) -> DataFrame:
        """Build the bridge rows for ``facts`` (``encounter_id``, ``encounter_key`` and ``admission_year``).

        Links are joined to the code dimension and deduplicated before the fact join, so even a heavily skewed
        encounter contributes at most one row per code. This costs an extra shuffle, which the caller can avoid
        by setting ``is_even`` when links are known to be evenly distributed across encounters.
        """
        code_id = self.codes.natural_key
        code_key = self.codes.table.id
        links = source[self.links.name].join(
            warehouse[self.codes.table.name].select(code_id, code_key), code_id
        )
        if is_even:
            row_num = row_number().over(
                Window.partitionBy("encounter_id", code_key).orderBy(
                    desc(self.links.id)
                )
            )
            deduplicated = (
                links.repartition("encounter_id")
                .withColumn("nth", row_num)
                .filter("nth = 1")
            )
        else:
            latest_detail = max_by(self.detail, self.links.id).alias(self.detail)
            deduplicated = links.groupBy("encounter_id", code_key).agg(latest_detail)
        bridge_rows = deduplicated.join(
            facts.select("encounter_id", "encounter_key", "admission_year"),
            "encounter_id",
        )
        return self.table.conform(bridge_rows.withColumns(self.attributes()))

    def load(self, draft: Transaction, source: Tables, deleted_keys: DataFrame) -> None:
        """Rebuild the bridge rows for every encounter in ``source``, retaining existing rows for ``deleted_keys``."""
        bins = compute_key_histogram(
            source[self.links.name].dropna(subset=["encounter_id"]), "encounter_id"
        )
        is_even = all(link_count <= MAX_COLLECTED_LINKS for _, _, link_count in bins)
        rebuilt = self.build(
            source,
            lacking_keys(draft.read(FACT_ENCOUNTERS), deleted_keys),
            draft,
            is_even,
        )
        draft.replace(
            self.table, rebuilt.unionByName(draft.read(self.table, only=deleted_keys))
        )


DIAGNOSIS_BRIDGE = Bridge(
    table=BRIDGE_DIAGNOSES,
    links=ENCOUNTER_DIAGNOSES,
    codes=DIAGNOSIS,
    detail="diagnosis_sequence",
    attributes=lambda: {
        "is_primary_diagnosis": col("diagnosis_sequence").eqNullSafe(1)
    },
)
PROCEDURE_BRIDGE = Bridge(
    table=BRIDGE_PROCEDURES,
    links=ENCOUNTER_PROCEDURES,
    codes=PROCEDURE,
    detail="procedure_date",
    attributes=lambda: {"procedure_date_key": date_key("procedure_date")},
)

BRIDGES = (DIAGNOSIS_BRIDGE, PROCEDURE_BRIDGE)
