"""Reports on the hospital that is worked out by hand, their order and options, and those that SQL cannot state."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support.oracle import connect
from tests.support.rows import (
    INPUT_TABLES,
    create_arrow_table,
    to_multiset,
    append_stream_file,
    collect_tuples,
)
from tests.support.small_hospital import LOAD_DATE, SMALL_HOSPITAL
from wardhouse.definitions import prepend_ctes
from wardhouse.plans.legacy import build_legacy_facts
from wardhouse.reports import jobs, revenue, volumes
from wardhouse.reports.benchmark import BENCHMARK_QUERIES, benchmark_schemas
from wardhouse.schema.production import ENCOUNTERS
from wardhouse.workspace import get_refreshed_warehouse


@pytest.fixture(params=["sample", "awkward"])
def delivery(request, sample_data, awkward) -> str:
    return awkward if request.param == "awkward" else str(sample_data / "sf0.01")


def query(folder: str, sql: str) -> list[tuple]:
    return connect(folder).sql(prepend_ctes(sql)).fetchall()


def test_monthly_encounters_come_in_order_on_both_schemas(small_source, small_star):
    groups = [
        (1, "Cardiology", "ER"),
        (1, "Cardiology", "Inpatient"),
        (1, "Oncology", "Inpatient"),
        (2, "Cardiology", "Outpatient"),
        (2, "Oncology", "ER"),
        (4, "Cardiology", "Inpatient"),
    ]
    on_source = volumes.monthly_encounters_source(small_source)
    on_star = volumes.monthly_encounters_star(small_star)
    assert collect_tuples(on_source) == [
        (f"2025-0{month}", *names, 1, 1) for month, *names in groups
    ]
    assert collect_tuples(on_star.drop("month_name")) == [
        (2025, *group, 1, 1) for group in groups
    ]


def test_revenue_goes_by_claim_month_or_by_admission_month(small_source, small_star):
    by_claim = revenue.revenue_by_specialty_source(small_source)
    assert collect_tuples(by_claim) == [
        ("2025-02", "Cardiology", 200),
        ("2025-01", "Oncology", 50),
    ]
    assert collect_tuples(
        revenue.revenue_by_specialty_star(small_star).drop("year", "month")
    ) == [
        ("January", "Cardiology", 200),
        ("January", "Oncology", 50),
        ("February", "Cardiology", 0),
        ("February", "Oncology", 0),
        ("April", "Cardiology", 0),
    ]


def test_the_legacy_load_multiplies_totals(small_source):
    totals = dict(
        collect_tuples(
            build_legacy_facts(small_source), "encounter_id", "total_allowed_amount"
        )
    )
    assert totals == {1: 800, 2: None, 3: None, 4: 100, 5: None, 6: None}


def test_patients_can_be_counted_as_persons_instead_of_versions(spark, awkward):
    star = get_refreshed_warehouse(spark, awkward)
    by_version = collect_tuples(
        volumes.monthly_encounters_star(star), "unique_patients"
    )
    by_person = collect_tuples(
        volumes.monthly_encounters_star(star, patient="patient_id"), "unique_patients"
    )
    persons = """SELECT count(DISTINCT [patient_id]) FROM latest_facts
        GROUP BY year, month, specialty_name, encounter_type_code"""
    assert to_multiset(by_person) == to_multiset(query(awkward, persons))
    assert by_version > by_person


def test_chains_match_a_walk_through_all_pairs_of_stays(spark, delivery):
    stays = query(
        delivery,
        """SELECT encounter_id, patient_id, encounter_date, discharge_date FROM encounters
        WHERE encounter_type = 'Inpatient' AND patient_id IS NOT NULL
            AND coalesce(discharge_date, encounter_date) >= encounter_date""",
    )
    previous = {}
    for stay, patient, admitted, _ in stays:
        earlier = [
            (discharged, other)
            for other, other_patient, _, discharged in stays
            if other_patient == patient
            and discharged
            and timedelta(0) < admitted - discharged <= timedelta(hours=720)
        ]
        previous[stay] = max(earlier)[1] if earlier else None

    def trace(stay):
        path = [stay]
        while previous[path[-1]] is not None:
            path.append(previous[path[-1]])
        return path[-1], len(path) - 1

    sizes = Counter(trace(stay)[0] for stay in previous)
    expected = [
        (stay, previous[stay], *trace(stay), sizes[trace(stay)[0]]) for stay in previous
    ]
    assert to_multiset(jobs.readmission_chains(spark, delivery)) == to_multiset(
        expected
    )


def test_quantiles_are_values_within_one_percent_of_their_rank(spark, delivery):
    groups = query(
        delivery,
        """SELECT specialty_name, measure, list(value::DOUBLE ORDER BY value)
        FROM facts UNPIVOT (value FOR measure IN (length_of_stay_days, total_allowed_amount))
        WHERE is_readmission_candidate GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(jobs.stay_and_revenue_quantiles(spark, delivery))
    }
    assert len(estimates) == 3 * len(groups)
    for specialty, measure, values in groups:
        for percentile in (50, 90, 99):
            count, estimate = estimates[specialty, measure, percentile]
            assert count == len(values) and estimate in values
            assert bisect_right(values, estimate) * 100 >= (percentile - 1) * count
            assert bisect_left(values, estimate) * 100 <= (percentile + 1) * count


def test_merged_sketches_are_within_five_percent_of_the_distinct_patients(
    spark, delivery
):
    exact = query(
        delivery,
        """SELECT grain, period, specialty_name, count(*), count(DISTINCT [patient_id]) FROM (
            SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
                unnest([encounter_month, year || '-Q' || quarter(admitted), year::VARCHAR, 'all']) AS period
            FROM facts
        ) GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(jobs.unique_patients_approx(spark, delivery))
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact
    }


def test_the_benchmark_computes_all_eight_reports_and_times_the_load_apart(
    store, small_source, monkeypatch
):
    seen = {}

    def observed(report):
        return lambda tables: report(tables).observe(
            seen.setdefault(report.__name__, Observation()), F.count("*")
        )

    for question, reports in BENCHMARK_QUERIES.items():
        monkeypatch.setitem(BENCHMARK_QUERIES, question, tuple(map(observed, reports)))
    load, *questions = benchmark_schemas(
        store, small_source, LOAD_DATE, runs=1
    ).collect()
    assert len(seen) == 8 and all(
        rows > 0 for observation in seen.values() for rows in observation.get.values()
    )
    assert (load.step, load.source_seconds) == ("load", None) and load.star_seconds > 0
    assert [question.step for question in questions] == list(BENCHMARK_QUERIES)
    assert all(
        question.speedup == question.source_seconds / question.star_seconds
        for question in questions
    )


def test_a_file_rewritten_inside_a_table_gets_a_new_warehouse(spark, tmp_path):
    for table in INPUT_TABLES:
        append_stream_file(tmp_path, table, SMALL_HOSPITAL.get(table.name, []))

    def encounters() -> int:
        return (
            jobs.monthly_encounters_star(spark, str(tmp_path))
            .agg(F.sum("total_encounters"))
            .first()[0]
        )

    assert encounters() == 6
    fewer = create_arrow_table(ENCOUNTERS.types, SMALL_HOSPITAL["encounters"][:2])
    pq.write_table(fewer, tmp_path / "encounters.parquet" / "part-0.parquet")
    assert encounters() == 2
