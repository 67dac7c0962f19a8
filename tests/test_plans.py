"""Test the physical plan and file layout properties required to run at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.support.plans import get_physical_plan, settings
from tests.support.rows import collect_tuples
from wardhouse.catalog import STAR_REPORTS
from wardhouse.operators.joins import lookup_join
from wardhouse.reports.benchmark import BENCHMARK_QUERIES
from wardhouse.reports.revenue import revenue_by_specialty_star
from wardhouse.schema.star import BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES, FACT_ENCOUNTERS
from wardhouse.sources.extract import read_extract
from wardhouse.workspace import get_loaded_warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def source(spark, sample_data):
    return read_extract(spark, str(sample_data / "sf0.001"))


@pytest.fixture(scope="module")
def star(spark, sample_data):
    return get_loaded_warehouse(spark, str(sample_data / "sf0.001"))


def test_reports_require_no_broadcasts_cartesian_joins_or_python_udfs(
    spark, source, star
):
    with settings(spark, NO_BROADCAST_CONF):
        plans = {
            report.__name__: get_physical_plan(report(star)) for report in STAR_REPORTS
        }
        plans |= {
            report.__name__: get_physical_plan(report(source))
            for report, _ in BENCHMARK_QUERIES.values()
        }
    assert [
        name
        for name, plan in plans.items()
        if re.search("Broadcast|Cartesian|Python|Pandas", plan)
    ] == []


@pytest.mark.parametrize(
    "table",
    [FACT_ENCOUNTERS, BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES],
    ids=lambda table: table.name,
)
def test_year_filter_prunes_partitions_and_files_are_sorted(star, table):
    year_df = star[table.name].where("admission_year = 2024")
    assert re.search(
        r"PartitionFilters: .*admission_year#\d+ = 2024", get_physical_plan(year_df)
    )
    paths = [
        path.removeprefix("file://")
        for (path,) in collect_tuples(year_df.select(input_file_name()).distinct())
    ]
    assert paths and all("/admission_year=2024/" in path for path in paths)
    for path in paths:
        rows = pq.ParquetFile(path).read().to_pylist()
        assert rows == sorted(
            rows, key=lambda row: [row[name] for name in table.layout.sort_by]
        )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("lowest"))
    small_data_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_data_conf):
        result_df = (
            lookup_join(skewed_df, min_ids_df, "key")
            .groupBy("key")
            .agg(F.max("lowest"), F.max("text"))
        )
        assert len(result_df.collect()) == 60_001
        assert "skew=true" in get_physical_plan(result_df)
