import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.rows import make_change_row, write_input_tables
from tests.support.small_hospital import SMALL_HOSPITAL
from wardhouse.catalog import JOBS
from wardhouse.cli import main
from wardhouse.errors import TableNameConflictError
from wardhouse.schema.production import BILLING
from wardhouse.sources.namespaces import register_delivery


@pytest.fixture
def delivery(spark, tmp_path) -> str:
    late_bill = make_change_row(
        1, BILLING, "2025-03-02", "2025-03-03", (4, 5, "40", "25", "2025-03-02", "Paid")
    )
    return write_input_tables(
        tmp_path, {**SMALL_HOSPITAL, "source_changes": [late_bill]}
    )


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_warehouse_pipeline_end_to_end(run, delivery, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "result"
    run("load", delivery, warehouse_dir, "--date", "2025-03-01")
    run("refresh", delivery, warehouse_dir)
    run("stream", delivery, warehouse_dir)
    run("summarize", warehouse_dir)
    assert "constraints hold" in run("verify", warehouse_dir)
    assert "275.00" in run(
        "sql", "SELECT sum(total_allowed_amount) FROM fact_encounters", warehouse_dir
    )

    run("report", "revenue_by_specialty_summary", warehouse_dir, "--output", output_dir)
    assert sum(pq.read_table(output_dir)["total_allowed_revenue"].to_pylist()) == 275
    cross_schema_query = """SELECT concat_ws('/', max(claim_status), sum(total_allowed_amount), max(month_year))
        FROM production.billing JOIN star_schema.fact_encounters USING (encounter_id)
        JOIN star_schema.date_spine USING (date_key) JOIN star_schema.dim_specialty USING (specialty_key)
        WHERE specialty_name = 'Oncology'"""
    assert "Denied/50.00/2025-01" in run(
        "sql", cross_schema_query, warehouse_dir, "--production", delivery
    )


def test_register_delivery_does_not_overwrite_unrelated_table(spark, delivery):
    spark.sql("CREATE DATABASE theirs")
    spark.range(3).write.saveAsTable("theirs.patients")
    with pytest.raises(TableNameConflictError, match="theirs.patients"):
        register_delivery(spark, delivery, schema="theirs")
    assert spark.table("theirs.patients").count() == 3


def test_load_fails_on_invalid_extract_schema(delivery, tmp_path, capsys):
    pq.write_table(pa.table({"patient_id": [1]}), tmp_path / "patients.parquet")
    assert main(["load", delivery, str(tmp_path / "warehouse")]) == 1
    assert "patients.mrn should be string but is missing" in capsys.readouterr().err


def test_report_fails_when_warehouse_is_missing(spark, tmp_path, capsys):
    assert main(["report", "calendar_slices", str(tmp_path)]) == 1
    assert "has no table fact_encounters" in capsys.readouterr().err


def test_restores_tables_from_dump_directory(run, tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "1.sql").write_text(
        "INSERT INTO specialties VALUES\n(1, 'a', 'A'),\n(1, 'b', 'B');\n"
    )
    run("restore", tmp_path / "dump", tmp_path / "tables")
    assert "|a " in run(
        "sql", "SELECT max(specialty_name) FROM specialties", tmp_path / "tables"
    )


def test_jobs_are_listed_and_run_by_name(run, delivery):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(JOBS)
    assert "Cardiology" in run("run", "revenue_by_specialty_source", delivery)
