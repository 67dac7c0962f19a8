"""Summary report for a restored SQL dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from wardhouse.functions.measures import zero_if_null
from wardhouse.operators.joins import union_by_name
from wardhouse.quality.constraints import find_foreign_key_violations
from wardhouse.schema.production import PRODUCTION_TABLES
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.dump import DUPLICATE, NO_TABLE, QUARANTINED_LINES


def build_restore_report(restored: Tables) -> DataFrame:
    """Report each production table's loaded, quarantined and orphaned row counts, null count and latest date."""

    def get_row_stats(table: Table) -> DataFrame:
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in table.columns)
        date_exprs = [
            f"date({name})"
            for name, dtype in table.types.items()
            if dtype in ("date", "timestamp_ntz")
        ]
        return restored[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{null_count_expr} AS nulls",
            f"array_max(array({', '.join(date_exprs) or 'date(NULL)'})) AS day",
        )

    quarantined = (
        restored[QUARANTINED_LINES.name]
        .filter(col("reason") != NO_TABLE)
        .select("table_name", "reason")
    )
    orphaned = (
        find_foreign_key_violations(restored, PRODUCTION_TABLES)
        .selectExpr("table_name", "row_id AS orphan_id")
        .distinct()
    )
    all_table_names = quarantined.sparkSession.range(1, numPartitions=1).select(
        explode(lit([table.name for table in PRODUCTION_TABLES])).alias("table_name")
    )
    return (
        union_by_name(
            [
                *map(get_row_stats, PRODUCTION_TABLES),
                quarantined,
                orphaned,
                all_table_names,
            ]
        )
        .groupBy("table_name")
        .agg(
            count("nulls").alias("loaded_rows"),
            count_if(col("reason") == DUPLICATE).alias("duplicate_rows"),
            count_if(col("reason") != DUPLICATE).alias("invalid_rows"),
            zero_if_null(F.sum("nulls")).alias("null_values"),
            count("orphan_id").alias("orphan_rows"),
            F.max("day").alias("latest_day"),
        )
    )
