import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_hospital import generate_edge_case_hospital
from tests.support.rows import RowsByTable, production, write_input_tables
from tests.support.small_hospital import LOAD_DATE, SMALL_HOSPITAL
from wardhouse.plans.load import load_warehouse
from wardhouse.runtime.session import build_session
from wardhouse.schema.table import Tables
from wardhouse.sources.store import Snapshot, Store

pytest.register_assert_rewrite("tests.support.oracle")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        # Retry failed tasks, as on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to check that wall-clock arithmetic stays correct.
            "spark.sql.session.timeZone": "America/New_York",
            # Tuned for running thousands of query plans over a few rows each.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample deliveries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> RowsByTable:
    return generate_edge_case_hospital(seed=7)


@pytest.fixture(scope="session")
def awkward(awkward_rows, tmp_path_factory) -> str:
    """Write a small dataset with many nulls, duplicates, ties and orphaned foreign keys, and return its path."""
    return write_input_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_source(spark) -> Tables:
    return production(spark, SMALL_HOSPITAL)


@pytest.fixture(scope="session")
def small_star(spark, small_source, tmp_path_factory) -> Snapshot:
    """Return the warehouse snapshot after the initial load of the small hospital dataset."""
    return load_warehouse(
        Store(spark, str(tmp_path_factory.mktemp("small"))), small_source, LOAD_DATE
    )


@pytest.fixture
def small_store(store, small_star) -> Store:
    """Return a branch of ``small_star`` that a test can safely modify."""
    store.branch_from(small_star)
    return store
