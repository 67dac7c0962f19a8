"""Helpers that temporarily override Spark configuration and inspect physical plans and task metrics."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class Task(NamedTuple):
    stage: int
    rows_scanned: int
    rows_received: int
    rows_shuffled: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the block's task metrics, using an event log in ``folder``."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    tasks = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            shuffle_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_write = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            tasks.append(
                Task(
                    event["Stage ID"],
                    metrics["Input Metrics"]["Records Read"],
                    shuffle_read,
                    shuffle_write,
                )
            )
