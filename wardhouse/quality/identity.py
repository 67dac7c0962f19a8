"""Entity resolution for patients who are registered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wardhouse.operators.graphs import connected_components
from wardhouse.operators.groups import with_group_size
from wardhouse.operators.joins import lookup_join, union_by_name
from wardhouse.schema.production import PATIENTS
from wardhouse.sources.changes import get_valid_changes

# Match keys: two patient ids are linked if their records match on all columns of any one key.
IDENTIFIERS = (("mrn",), ("date_of_birth", "first_name", "last_name"))


def patient_identity_groups(patients: DataFrame, feed: DataFrame) -> DataFrame:
    """Group patient ids that may be the same person, matching transitively across current and historical records.

    Names are trimmed and compared case-insensitively, MRNs are compared exactly, and null or empty values never match.
    Each id is linked only to the lowest id with the same match key, so a value shared by millions of ids produces one
    edge per id rather than one per pair.

    Returns:
        Every ``patient_id`` with ``group_id``, the lowest id in its group, and ``group_size``.
    """
    records = union_by_name([patients, get_valid_changes(feed, PATIENTS)]).selectExpr(
        "patient_id",
        "date_of_birth",
        "nullif(mrn, '') AS mrn",
        "nullif(lower(trim(first_name)), '') AS first_name",
        "nullif(lower(trim(last_name)), '') AS last_name",
    )

    def build_edges(match_key: tuple[str, ...]) -> DataFrame:
        non_null_records = records.select("patient_id", *match_key).dropna()
        shared_keys = (
            non_null_records.groupBy(*match_key)
            .agg(
                F.min("patient_id").alias("lowest"),
                F.max("patient_id").alias("highest"),
            )
            .filter("lowest < highest")
        )
        return lookup_join(non_null_records, shared_keys, match_key, "inner").select(
            "patient_id", "lowest"
        )

    components = connected_components(
        union_by_name(map(build_edges, IDENTIFIERS))
    ).withColumnRenamed("node", "patient_id")
    groups = (
        records.select("patient_id")
        .distinct()
        .join(components, "patient_id", "left")
        .select("patient_id", coalesce("component", "patient_id").alias("group_id"))
    )
    return with_group_size(groups, "group_id", "patient_id", "group_size")
