"""Benchmark query performance on the star schema against the production schema."""

from collections.abc import Callable
from datetime import date
from statistics import median
from time import perf_counter

from pyspark.sql import DataFrame

from wardhouse.plans.load import load_warehouse
from wardhouse.reports import combinations, readmissions, revenue, volumes
from wardhouse.schema.table import Tables
from wardhouse.sources.store import Store

Report = Callable[[Tables], DataFrame]

BENCHMARK_QUERIES: dict[str, tuple[Report, Report]] = {
    "monthly_encounters": (
        volumes.monthly_encounters_source,
        volumes.monthly_encounters_star,
    ),
    "diagnosis_procedure_pairs": (
        combinations.diagnosis_procedure_pairs_source,
        combinations.diagnosis_procedure_pairs_star,
    ),
    "readmission_rate": (
        readmissions.readmission_rate_source,
        readmissions.readmission_rate_star,
    ),
    "revenue_by_specialty": (
        revenue.revenue_by_specialty_source,
        revenue.revenue_by_specialty_star,
    ),
}
"""The four business queries, each implemented on the production schema and on the star schema."""

_RESULT_SCHEMA = "step string, source_seconds double, star_seconds double, speedup double, runs_to_repay_load double"


def benchmark_schemas(
    store: Store, source: Tables, load_date: date, runs: int = 3
) -> DataFrame:
    """Load a warehouse into ``store`` and time each query on both schemas, taking the median of ``runs`` executions.

    Returns:
        A row for the load, which only has ``star_seconds``, and one per query. ``runs_to_repay_load`` is the
        break-even number of runs at which the time saved equals the load time; null if no time is saved.
    """
    start_time = perf_counter()
    star = load_warehouse(store, source, load_date, refreshable=False)
    load_seconds = perf_counter() - start_time

    results = [("load", None, load_seconds, None, None)]
    for query_name, (source_report, star_report) in BENCHMARK_QUERIES.items():
        # Alternate the two implementations so that warm-up effects do not favor just one of them.
        timings = [
            (_time_report(source_report, source), _time_report(star_report, star))
            for _ in range(runs)
        ]
        source_seconds, star_seconds = map(median, zip(*timings, strict=True))
        saved_seconds = source_seconds - star_seconds
        break_even_runs = load_seconds / saved_seconds if saved_seconds > 0 else None
        results.append(
            (
                query_name,
                source_seconds,
                star_seconds,
                source_seconds / star_seconds,
                break_even_runs,
            )
        )
    return store.spark.createDataFrame(results, _RESULT_SCHEMA)


def _time_report(report: Report, tables: Tables) -> float:
    """Return the seconds taken to plan and fully execute a report. The noop sink discards rows on the executors."""
    start_time = perf_counter()
    report(tables).write.format("noop").mode("append").save()
    return perf_counter() - start_time
