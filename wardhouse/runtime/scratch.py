"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet. Unlike cached blocks, they survive executor loss and give Spark
accurate size statistics for planning downstream joins.
"""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardhouse.runtime.files import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_INTEGER_BACKED_TYPES = {"bigint", "int", "boolean", "date", "timestamp_ntz"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardhouse-"))
    return sc.getCheckpointDir()


@cache
def session_folder(spark: SparkSession) -> Folder:
    """Return this session's subfolder of the shared folder. It is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark), "wardhouse")


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a temporary folder for one operation. Use it in a ``with`` block to free the space early."""
    return TemporaryFolder(spark, session_folder(spark).path, label)


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd-compressed writer, using Parquet v2 for delta encoding if all columns are integer-backed."""
    version = (
        "v2" if all(dtype in _INTEGER_BACKED_TYPES for _, dtype in df.dtypes) else "v1"
    )
    return df.write.option("compression", "zstd").option(
        "parquet.writer.version", version
    )


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to ``folder`` (the session folder by default) and read it back, so it is computed only once."""
    folder = folder or session_folder(df.sparkSession)
    path = f"{folder.path}/rows-{uuid4().hex}"
    compact_writer(df).parquet(path)
    return folder.spark.read.schema(df.schema).parquet(path)
