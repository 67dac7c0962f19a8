"""Change feed audits: the records each daily load received and the effective changes it made."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from wardhouse.functions.measures import zero_if_null
from wardhouse.operators.joins import union_by_name
from wardhouse.schema.production import (
    BILLING,
    ENCOUNTER_DIAGNOSES,
    ENCOUNTER_PROCEDURES,
    ENCOUNTERS,
    PATIENTS,
    PROVIDERS,
)
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.changes import (
    WRITE_ORDER,
    changed_row_id,
    get_latest_changes_per_load,
    get_state_transitions,
)

# Source columns for the tracked attributes of the SCD Type 2 dimensions.
TRACKED_COLUMNS = {
    PATIENTS: ("first_name", "last_name", "gender", "mrn"),
    PROVIDERS: ("first_name", "last_name", "credential"),
}

_CHANGE_FLAGS = {
    ENCOUNTERS: "encounter_changed",
    ENCOUNTER_DIAGNOSES: "diagnoses_changed",
    ENCOUNTER_PROCEDURES: "procedures_changed",
    BILLING: "billing_changed",
}


def audit_feed(feed: DataFrame) -> DataFrame:
    """Count the received rows by outcome for each load and table.

    A row is ``repeated`` if it is a duplicate, ``rejected`` if it has no id or known table, ``superseded`` if a
    newer change to the same row had arrived by that load, and otherwise ``applied``. Independently, a change is
    ``late`` if it took more than a day to arrive.
    """
    changes = feed.groupBy(
        "source_table", changed_row_id().alias("row_id"), "load_date", *WRITE_ORDER
    ).count()
    daily_row_stats = changes.groupBy("source_table", "row_id", "load_date").agg(
        F.sum("count").alias("received"),
        count("*").alias("changes"),
        count_if(datediff("load_date", to_date("update_date")) > 1).alias("late"),
        F.max(struct(*WRITE_ORDER)).alias("newest"),
    )
    is_valid = isnotnull("row_id")
    latest_as_of_load = F.max("newest").over(
        Window.partitionBy("source_table", "row_id").orderBy("load_date")
    )
    rejected = zero_if_null(F.sum(when(~is_valid, col("changes"))))
    applied = count_if("applies_one")
    return (
        daily_row_stats.withColumn(
            "applies_one", is_valid & (col("newest") == latest_as_of_load)
        )
        .groupBy("load_date", "source_table")
        .agg(
            F.sum("received").alias("received"),
            (F.sum("received") - F.sum("changes")).alias("repeated"),
            rejected.alias("rejected"),
            (F.sum("changes") - rejected - applied).alias("superseded"),
            applied.alias("applied"),
            F.sum("late").alias("late"),
        )
    )


def changed_encounters(source: Tables, feed: DataFrame) -> DataFrame:
    """Return the encounters whose row, links or bills changed in each load. A reassigned row flags both encounters."""

    def flag_encounters(table: Table, flag: str) -> DataFrame:
        changes = get_state_transitions(
            source[table.name], get_latest_changes_per_load(feed, table), table
        )
        affected_ids = explode(array("old.encounter_id", "new.encounter_id"))
        return changes.select(
            "load_date", affected_ids.alias("encounter_id"), lit(flag).alias("flag")
        )

    return (
        union_by_name(
            flag_encounters(table, flag) for table, flag in _CHANGE_FLAGS.items()
        )
        .dropna()
        .groupBy("load_date", "encounter_id")
        .agg(
            *(F.max(col("flag") == flag).alias(flag) for flag in _CHANGE_FLAGS.values())
        )
    )


def tracked_changes(source: Tables, feed: DataFrame) -> DataFrame:
    """List tracked column changes as ``filled``, ``cleared`` or ``replaced``. A plain ``<>`` detects only the last."""

    def unpivot_changes(table: Table, columns: tuple[str, ...]) -> DataFrame:
        stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in columns)
        return (
            get_state_transitions(
                source[table.name], get_latest_changes_per_load(feed, table), table
            )
            .filter("old IS NOT NULL")
            .selectExpr(
                f"'{table.name}' AS table_name",
                "row_id",
                "load_date",
                f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
            )
        )

    change_kind = (
        when(isnull("old_value"), "filled")
        .when(isnull("new_value"), "cleared")
        .otherwise("replaced")
    )
    unpivoted = union_by_name(
        unpivot_changes(table, columns) for table, columns in TRACKED_COLUMNS.items()
    )
    return unpivoted.filter("NOT old_value <=> new_value").withColumn(
        "change_kind", change_kind
    )
