"""Tests for dump ingestion against a character-by-character reference parser. The invalid lines here are synthetic."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support.plans import settings
from tests.support.rows import to_multiset, create_df, collect_tuples
from wardhouse.quality.restore import build_restore_report
from wardhouse.schema.production import DUMP_LINES, PRODUCTION_TABLES
from wardhouse.sources import jobs
from wardhouse.sources.dump import ingest_dump, parse_lines, read_dump_files

TABLES = {table.name: table for table in PRODUCTION_TABLES}
TIME_FORMATS = {"date": "%Y-%m-%d", "timestamp_ntz": "%Y-%m-%d %H:%M:%S"}

EXPECTED_STATUSES = {
    "specialties": {
        "(1, 'Ear, Nose (and) Voice', 'NULL'),": "ok",
        " \r (2,'It''s',    NULL); \r": "ok",
        "(3, '''', 'back\\'),": "ok",
        "(4, '" + "long ''quoted'' " * 20_000 + "', ''),": "ok",
        "(-9223372036854775808, '-- no comment', '🫁'),": "ok",
        "(9223372036854775808, 'a', 'b'),": "bad_value",
        "(1.0, 'a', 'b'),": "bad_value",
        "('5', 'a', 'b'),": "bad_value",
        "(NULL, 'a', 'b'),": "bad_value",
        "(5, 6, 'b'),": "bad_value",
        "(5, 'a'),": "wrong_count",
        "(NULL, 'a', 'b', 'c'),": "wrong_count",
        "(5, 'a', 'b')": "malformed",
        "(5, 'cut off": "malformed",
        "(5, '" + "never closed '' " * 20_000 + "),": "malformed",
        "(5 , 'a', 'b'),": "malformed",
        "(5, null, 'b'),": "malformed",
        "(5., 'a', 'b'),": "malformed",
        "(٥, 'a', 'b'),": "malformed",
        "\t(5, 'a', 'b'),": "malformed",
        "(5, 'a', 'b'), ": "malformed",
        "(5, 'a', 'b'), (6, 'a', 'b');": "malformed",
        "insert into billing values": "malformed",
    },
    "departments": {
        "(1, 'a', -2147483648, 007),": "ok",
        "(2, 'a', 1, 2147483648),": "bad_value",
    },
    "billing": {
        "(1, 1, 9999999999.99, -5, '0001-01-01', NULL),": "ok",
        "(2, 1, 0.5, NULL, '1582-10-10', NULL),": "ok",
        "(3, 1, 10000000000, 1, NULL, NULL),": "bad_value",
        "(3, 1, 1.000, 1, NULL, NULL),": "bad_value",
        "(3, 1, 1, 1, '2023-02-29', NULL),": "bad_value",
        "(3, 1, 1, 1, '0000-01-01', NULL),": "bad_value",
        "(3, 1, 1, 1, '2023-2-01', NULL),": "bad_value",
    },
    "encounters": {
        "(1, 1, 1, 'ER', '2024-03-10 02:30:00', '9999-12-31 23:59:59', 1),": "ok",
        "(2, 1, 1, 'ER', '2024-03-10 24:00:00', NULL, 1),": "bad_value",
        "(2, 1, 1, 'ER', '2024-03-10 23:59:60', NULL, 1),": "bad_value",
        "(2, 1, 1, 'ER', '2024-03-10', NULL, 1),": "bad_value",
    },
    "Billing": {"(1, 1, 1, 1, NULL, NULL),": "no_table", "cut off": "no_table"},
}


def split_tuple(text: str) -> list[str] | None:
    if not (text.startswith("(") and text.endswith(("),", ");"))):
        return None
    tokens, in_quotes = [""], False
    for character in text[1:-2]:
        in_quotes ^= character == "'"
        if character == "," and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    tokens[1:] = [token.lstrip(" ") for token in tokens[1:]]

    def is_valid_literal(token: str) -> bool:
        if len(token) > 1 and token[0] == token[-1] == "'":
            return "'" not in token[1:-1].replace("''", "")
        return bool(re.fullmatch(r"NULL|-?[0-9]+(\.[0-9]+)?", token))

    return tokens if all(map(is_valid_literal, tokens)) else None


def typed(token: str, kind: str) -> object:
    """Cast a token to the column type `kind`, raising ValueError if it is invalid for that type."""
    if token == "NULL":
        return None
    if token.startswith("'") != (kind in ("string", *TIME_FORMATS)):
        raise ValueError(token)
    if kind == "string":
        return token[1:-1].replace("''", "'")
    if kind in TIME_FORMATS:
        timestamp = datetime.strptime(token[1:-1], TIME_FORMATS[kind])
        value = timestamp.date() if kind == "date" else timestamp
        is_valid = str(value) == token[1:-1]
    elif kind.startswith("decimal"):
        integer_part, _, fractional_part = token.lstrip("-").partition(".")
        value = Decimal(token)
        is_valid = len(integer_part) <= 10 and len(fractional_part) <= 2
    else:
        value = int(token)
        limit = 2 ** (31 if kind == "int" else 63)
        is_valid = -limit <= value < limit
    if not is_valid:
        raise ValueError(token)
    return value


def classify(
    table_name: str | None, tokens: list[str] | None
) -> tuple[str, list | None]:
    if table_name not in TABLES:
        return "no_table", None
    if tokens is None:
        return "malformed", None
    if len(tokens) != len(TABLES[table_name].columns):
        return "wrong_count", None
    try:
        row = list(map(typed, tokens, TABLES[table_name].types.values()))
    except ValueError:
        return "bad_value", None
    return ("bad_value", None) if row[0] is None else ("ok", row)


def reference_parse_dump(lines: list[tuple]) -> list[tuple]:
    """Return (line ID, table name, status, raw values, typed row) for each data line."""
    table_by_file, result = {}, []
    for line_id, file_name, raw_line in sorted(lines):
        text = raw_line.strip(" \r")
        if header := re.fullmatch("INSERT INTO ([A-Za-z0-9_]+) VALUES", text):
            table_by_file[file_name] = header[1]
        elif text and not text.startswith("--"):
            table_name, tokens = table_by_file.get(file_name), split_tuple(text)
            status, row = classify(table_name, tokens)
            raw_values = row and [
                typed(token, "string") if token[0] in "'N" else token
                for token in tokens
            ]
            result.append((line_id, table_name, status, raw_values, row))
    return result


def reference_restore_dump(lines: list[tuple]) -> tuple[dict, list[tuple]]:
    """Return each table's expected rows, keyed by ID, and the expected restore report."""
    rows_by_table = {name: {} for name in TABLES}
    quarantine_counts = Counter()
    for _, name, _, _, row in reference_parse_dump(lines):
        if row and row[0] not in rows_by_table[name]:
            rows_by_table[name][row[0]] = dict(
                zip(TABLES[name].columns, row, strict=True)
            )
        else:
            quarantine_counts[name, "duplicate" if row else "invalid"] += 1
    report = []
    for name, table in TABLES.items():
        rows = rows_by_table[name].values()
        valid_keys = {
            column: {None, *rows_by_table[parent.name]}
            for column, parent in table.references.items()
        }
        values = [value for row in rows for value in row.values()]
        orphan_count = sum(
            any(row[column] not in valid_keys[column] for column in valid_keys)
            for row in rows
        )
        dates = [
            date(value.year, value.month, value.day)
            for value in values
            if isinstance(value, date)
        ]
        counts = (
            len(rows),
            quarantine_counts[name, "duplicate"],
            quarantine_counts[name, "invalid"],
            values.count(None),
            orphan_count,
        )
        report.append((name, *counts, max(dates, default=None)))
    return rows_by_table, report


@pytest.fixture(scope="module")
def odd_lines() -> list[tuple]:
    first_file = [
        "(0, 'before', 'any header'),",
        "",
        " \r",
        "-- INSERT INTO billing VALUES",
    ]
    for name, status_by_line in EXPECTED_STATUSES.items():
        first_file += [f"  INSERT INTO {name} VALUES\r", *status_by_line]
    second_file = [
        "(9, 'no header', 'in this file'),",
        "INSERT INTO specialties VALUES",
        "(001, 'same id', 'as 1');",
    ]
    return [
        *(
            (index * 40_000, "a.sql", text)
            for index, text in enumerate(first_file, start=-3)
        ),
        *(
            (index * 40_000 + 1, "b.sql", text)
            for index, text in enumerate(second_file, start=9)
        ),
    ]


@pytest.fixture(scope="module")
def sample_lines(sample_data) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            sample_data / "sf0.01" / "dump_lines.parquet"
        ).to_pylist()
    ]


def test_parse_lines_assigns_expected_status_to_edge_cases(spark, odd_lines):
    parsed = collect_tuples(
        parse_lines(create_df(spark, DUMP_LINES, odd_lines)).orderBy("line_id")
    )
    statuses = {(name, text): status for _, _, text, name, status, _ in parsed}
    assert {
        name: {text: statuses[name, text] for text in texts}
        for name, texts in EXPECTED_STATUSES.items()
    } == EXPECTED_STATUSES
    assert [(line[0], *line[3:]) for line in parsed] == [
        line[:4] for line in reference_parse_dump(odd_lines)
    ]


def test_restore_is_idempotent_and_matches_reference(spark, store, odd_lines):
    for _ in range(2):
        snapshot = ingest_dump(
            store, create_df(spark, DUMP_LINES, odd_lines), enforce_keys=True
        )
    expected_tables, expected_report = reference_restore_dump(odd_lines)
    for name, rows in expected_tables.items():
        assert to_multiset(
            tuple(row.values()) for row in snapshot[name].toArrow().to_pylist()
        ) == to_multiset(tuple(row.values()) for row in rows.values())
    assert to_multiset(build_restore_report(snapshot)) == to_multiset(expected_report)
    duplicates_df = snapshot["quarantined_lines"].filter("reason = 'duplicate'")
    assert collect_tuples(duplicates_df, "file_name", "line_text") == [
        ("b.sql", "(001, 'same id', 'as 1');")
    ]


def test_ingest_keeps_duplicate_ids_and_quarantines_invalid_lines(
    spark, store, odd_lines
):
    snapshot = ingest_dump(store, create_df(spark, DUMP_LINES, odd_lines))
    assert snapshot["specialties"].filter("specialty_id = 1").count() == 2
    expected = [
        (line_id, status)
        for line_id, _, status, _, _ in reference_parse_dump(odd_lines)
        if status != "ok"
    ]
    assert to_multiset(
        snapshot["quarantined_lines"], "line_id", "reason"
    ) == to_multiset(expected)


def test_sample_dump_matches_reference(spark, sample_data, sample_lines):
    data_dir = str(sample_data / "sf0.01")
    parsed = collect_tuples(jobs.dump_ingest(spark, data_dir).orderBy("line_id"))
    assert parsed == [line[:4] for line in reference_parse_dump(sample_lines)]
    assert to_multiset(jobs.dump_restore(spark, data_dir)) == to_multiset(
        reference_restore_dump(sample_lines)[1]
    )


def test_read_dump_files_preserves_line_order_across_partitions(spark, tmp_path):
    files = {
        "a dump+1.sql": [f"({row_id}, 'x', 'y'),\r" for row_id in range(400)],
        "more/b.sql": ["INSERT INTO billing VALUES", "", "(1);"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines), newline="")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual_lines = collect_tuples(
            read_dump_files(spark, str(tmp_path)).orderBy("line_id")
        )
    assert len({line_id for line_id, _, _ in actual_lines}) == len(actual_lines)
    assert [line[1:] for line in actual_lines] == [
        (name, line) for name, lines in files.items() for line in lines
    ]
