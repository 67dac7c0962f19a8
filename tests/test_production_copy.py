import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.rows import write_input_tables
from tests.support.small_hospital import SMALL_HOSPITAL
from wardhouse.errors import SchemaMismatchError
from wardhouse.schema.production import CHANGE_FEED, PATIENTS
from wardhouse.sources.extract import read_verified_extract


def test_rejects_extract_with_missing_column_or_type_mismatch(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, SMALL_HOSPITAL)
    pq.write_table(
        pa.table({"specialty_id": ["1"], "specialty_name": ["a"]}),
        tmp_path / "specialties.parquet",
    )
    error_pattern = (
        "specialty_id should be bigint but is string.*specialty_code.*missing"
    )
    with pytest.raises(SchemaMismatchError, match=error_pattern):
        read_verified_extract(spark, input_dir)
