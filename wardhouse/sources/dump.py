"""Load the production tables from SQL dump files.

The files contain positional inserts with one tuple per line::

    INSERT INTO specialties VALUES
    (1, 'Travellers'' Health', NULL),
    (2, 'Ear, Nose and Voice', 'ENV');

Apart from taking its table name from the preceding header, each line is classified independently, so a large file
can be processed by many tasks in parallel.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    col,
    count,
    get,
    isnull,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    shiftleft,
    size,
    substr,
    transform,
    try_element_at,
    url_decode,
    when,
    zip_with,
)

from wardhouse.operators.groups import forward_fill
from wardhouse.operators.joins import lookup_join
from wardhouse.runtime.files import Folder
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.runtime.scratch import materialize, create_scratch_folder
from wardhouse.schema.production import DUMP_LINES, PRODUCTION_TABLES
from wardhouse.schema.table import Layout, Table
from wardhouse.sources.store import Transaction, Snapshot, Store

# Line statuses in order of precedence.
NO_TABLE = "no_table"
MALFORMED = "malformed"
WRONG_COUNT = "wrong_count"
BAD_VALUE = "bad_value"
OK = "ok"
# Quarantine reason for an otherwise valid line that has the same id as an earlier one.
DUPLICATE = "duplicate"

# Line patterns. Possessive quantifiers keep matching linear and avoid stack overflows on very long strings.
_VALUE_PATTERN = r"NULL|-?\d++(?:\.\d++)?+|'[^']*+(?:''[^']*+)*+'"
_TUPLE_PATTERN = rf"\A\((?:{_VALUE_PATTERN})(?:, *+(?:{_VALUE_PATTERN}))*+\)[,;]\z"
_HEADER_PATTERN = r"\AINSERT INTO (\w++) VALUES\z"

# Literal syntax for each column type. Numeric ranges and calendar dates are validated by the cast.
_INTEGER_PATTERN = r"-?\d++"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LITERAL_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "decimal(12,2)": r"-?\d{1,10}(?:\.\d{1,2})?",
    "date": rf"'{_DATE_PATTERN}'",
    "timestamp_ntz": rf"'{_DATE_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d'",
}

PARSED_LINES = Table(
    "parsed_lines",
    {
        **DUMP_LINES.columns,
        "table_name": "string",
        "status": "string",
        "field_values": "array<string>",
        "bin": "string",
    },
    layout=Layout(folders_by="bin"),
)
"""Data lines with their status. ``bin`` is a valid line's table name, so each table scans only its own partition."""

QUARANTINED_LINES = Table(
    "quarantined_lines",
    {**DUMP_LINES.columns, "table_name": "string", "reason": "string"},
)

_INVALID_BIN = "invalid"
_ROW_NUMBER_BITS = 33


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all text files under a folder and assign line ids ordered by file name and position.

    Spark reads each file split in order, so a line id combines the split's rank (high bits) with the row number
    within the task (low bits). Only the splits, roughly one row per 128 MB, are ranked in an unpartitioned window.
    """
    lines_df = (
        spark.read.option("recursiveFileLookup", True)
        .text(folder, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            (monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)).alias(
                "row_number"
            ),
            col("value").alias("line_text"),
        )
    )
    split_keys = ["file_name", "split_start"]
    ranks_df = (
        lines_df.select(*split_keys)
        .distinct()
        .withColumn("rank", row_number().over(Window.orderBy(*split_keys)))
    )
    line_id = shiftleft(col("rank").cast("bigint"), _ROW_NUMBER_BITS) + col(
        "row_number"
    )
    full_path = url_decode(replace("file_name", lit("+"), lit("%2B")))
    relative_path = substr(full_path, lit(len(Folder(spark, folder).path) + 2))
    return lines_df.join(ranks_df, split_keys).select(
        line_id.alias("line_id"), relative_path.alias("file_name"), "line_text"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate data lines, skipping headers, comments and blank lines.

    Returns:
        The lines with ``table_name`` (from the nearest preceding header in the same file), ``status`` and, for valid
        lines, ``field_values``: numbers as written, strings unquoted and NULL as null.
    """
    text = col("text")
    tagged_df = (
        lines_df.withColumn("text", btrim("line_text", lit(" \r")))
        .filter((text != "") & ~text.startswith("--"))
        .withColumn(
            "table_name",
            when(text.rlike(_HEADER_PATTERN), regexp_extract(text, _HEADER_PATTERN, 1)),
        )
        .select(
            *DUMP_LINES.columns,
            "table_name",
            col("table_name").isNotNull().alias("is_header"),
        )
    )
    column_types = map_from_arrays(
        lit([table.name for table in PRODUCTION_TABLES]),
        lit([list(table.types.values()) for table in PRODUCTION_TABLES]),
    )
    tokenized_df = (
        forward_fill(tagged_df, "file_name", "line_id", "table_name")
        .filter(~col("is_header"))
        .withColumn("text", btrim("line_text", lit(" \r")))
        .withColumn(
            "tokens",
            when(
                text.rlike(_TUPLE_PATTERN),
                regexp_extract_all(text, lit(_VALUE_PATTERN), 0),
            ),
        )
        .withColumn("types", try_element_at(column_types, "table_name"))
    )
    has_bad_value = (get("tokens", 0) == "NULL") | array_contains(
        zip_with("tokens", "types", _matches_type), False
    )
    status = (
        when(isnull("types"), NO_TABLE)
        .when(isnull("tokens"), MALFORMED)
        .when(size("tokens") != size("types"), WRONG_COUNT)
        .when(has_bad_value, BAD_VALUE)
        .otherwise(OK)
    )
    values = when(col("status") == OK, transform("tokens", _unquote)).alias(
        "field_values"
    )
    return tokenized_df.withColumn("status", status).select(
        *DUMP_LINES.columns, "table_name", "status", values
    )


def ingest_dump(
    store: Store, lines_df: DataFrame, enforce_keys: bool = False
) -> Snapshot:
    """Load valid lines into the ten typed tables and quarantine the rest, overwriting any previous result.

    Args:
        store: destination for the ten tables, ``parsed_lines`` and ``quarantined_lines``.
        lines_df: the ``dump_lines`` table, or the result of ``read_dump_files``.
        enforce_keys: load only the first line for each id and quarantine later ones as duplicates.
    """
    draft = store.begin()
    partition_value = when(col("status") == OK, col("table_name")).otherwise(
        _INVALID_BIN
    )
    draft.replace(
        PARSED_LINES, parse_lines(lines_df).withColumn("bin", partition_value)
    )
    parsed_df = draft[PARSED_LINES.name]

    with create_scratch_folder(store.spark, "dump") as scratch:
        classified = _mark_duplicates(parsed_df, scratch) if enforce_keys else parsed_df
        quarantined_df = classified.filter(col("status") != OK).withColumnRenamed(
            "status", "reason"
        )
        writes = [
            partial(_write_typed_table, draft, classified, table)
            for table in PRODUCTION_TABLES
        ]
        run_in_parallel(
            store.spark,
            [*writes, partial(draft.replace, QUARANTINED_LINES, quarantined_df)],
        )
    return draft.commit("restore dump" if enforce_keys else "ingest dump")


def _mark_duplicates(parsed_df: DataFrame, scratch: Folder) -> DataFrame:
    """Mark all but the first valid line for each table and id as duplicates.

    Ids are compared numerically across all files. Only duplicated ids are joined back.
    """
    keyed_df = parsed_df.withColumn("row_id", get("field_values", 0).cast("bigint"))
    duplicates_df = (
        keyed_df.filter(col("status") == OK)
        .groupBy("table_name", "row_id")
        .agg(F.min("line_id").alias("first_line"), count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    status = when(col("line_id") > col("first_line"), DUPLICATE).otherwise(
        col("status")
    )
    return lookup_join(
        keyed_df, materialize(duplicates_df, scratch), ["table_name", "row_id"]
    ).withColumn("status", status)


def _write_typed_table(draft: Transaction, classified: DataFrame, table: Table) -> None:
    select_exprs = [
        f"field_values[{index}] AS {name}" for index, name in enumerate(table.columns)
    ]
    draft.replace(
        table,
        classified.filter(f"bin = '{table.name}' AND status = '{OK}'").selectExpr(
            *select_exprs
        ),
    )


def _matches_type(token: Column, kind: Column) -> Column:
    """Return whether a token is NULL or a valid literal of the given data type."""
    is_valid = when(token == "NULL", True).when(kind == "string", token.startswith("'"))
    for dtype, pattern in _LITERAL_PATTERNS.items():
        is_castable = btrim(token, lit("'")).try_cast(dtype).isNotNull()
        is_valid = is_valid.when(
            kind == dtype, token.rlike(rf"\A{pattern}\z") & is_castable
        )
    return is_valid


def _unquote(token: Column) -> Column:
    text = replace(token.substr(lit(2), length(token) - 2), lit("''"), lit("'"))
    return when(token.startswith("'"), text).when(token != "NULL", token)
