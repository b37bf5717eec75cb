"""Tests for CSV line parsing and file I/O. The malformed lines are synthetic."""

import itertools
import random

import pytest

from skytally.plans.layers.coordinates import get_airport_coordinates, read_airport_file
from skytally.session import changed_settings
from skytally.sources.delimited import CsvDialect, read_lines, write_lines
from tests.support.compare import assert_same_rows
from tests.support.frames import frame

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 256,
    "spark.sql.files.openCostInBytes": 1,
}


def reference_split_line(line: str) -> list | None:
    """Parse a line into fields character by character, returning None for malformed quoting."""
    fields, field, state = [], "", "start"
    for char in line + ";":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == ";":
            fields.append(field or None)
            state, field = "start", ""
        elif char == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + char
    return fields if state == "start" else None


def test_split_matches_reference_parser(spark):
    rng = random.Random(0)
    alphabet = '""";;;a \\\t#é' + "".join(map(chr, (0, 0x85, 0x2028, 0xFEFF, 0xFFFF)))
    lines = [
        "".join(line)
        for size in range(7)
        for line in itertools.product('";a ', repeat=size)
    ]
    lines += [
        "".join(rng.choices(alphabet, k=rng.randint(2, 10))) for _ in range(20_000)
    ]
    expected = []
    for line in lines:
        fields = reference_split_line(line) or []
        expected.append(
            (line, True, *fields) if len(fields) == 3 else (line, False, *[None] * 3)
        )
    lines_df = frame(spark, [(line,) for line in lines], "line string")
    assert_same_rows(CsvDialect(";").split(lines_df, ["a", "b", "c"]), expected)


def test_header_must_match_expected_columns(spark):
    cases = [
        ("ano;mes", True),
        ('"ANO";Mes', True),
        ("mes;ano", False),
        ("ano;mes;", False),
    ]
    lines_df = frame(spark, cases, "line string")
    assert_same_rows(
        lines_df.select("line", CsvDialect(";").is_header(["ano", "mes"])), cases
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_lines_preserves_order_and_flags_one_first_line_across_splits(
    spark, tmp_path, ending
):
    lines = ["", *(f"line {number}" for number in range(300)), "", "last"]
    (tmp_path / "file.csv").write_bytes(ending.join(lines).encode())
    with changed_settings(spark, SMALL_SPLITS_CONF):
        rows = sorted(read_lines(spark, tmp_path / "file.csv").collect())
    assert [row.line for row in rows] == lines
    assert [row.is_first for row in rows] == [True] + [False] * (len(lines) - 1)


def test_write_lines_round_trip_preserves_order(spark, tmp_path):
    rows = [
        (5 + 3 * number, f'é "{number % 7}" ' * (number % 3)) for number in range(200)
    ]
    archived_df = frame(spark, rows[::-1], "line_no bigint, line string")
    actual = sorted(
        read_lines(spark, write_lines(archived_df, str(tmp_path / "pieces"))).collect()
    )
    assert [row.line for row in actual] == [text for _, text in rows]
    assert [index for index, row in enumerate(actual) if row.is_first] == [0]


def test_keeps_first_complete_airport_record_across_splits(spark, tmp_path):
    lines = ["longitude_deg,ident,latitude_deg", "1,NA,", "2,NA,NaN"]
    lines += [f"{number},NA,{-number}" for number in range(3, 200)]
    (tmp_path / "airports.csv").write_text("\n".join(lines), encoding="utf-8-sig")
    with changed_settings(spark, SMALL_SPLITS_CONF):
        airports_df = read_airport_file(spark, tmp_path / "airports.csv")
        assert_same_rows(get_airport_coordinates(airports_df), [("NA", -3.0, 3.0)])


def test_airport_file_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "airports.csv").write_text("ident,latitude_deg\nAAAA,1\n")
    with pytest.raises(ValueError, match="longitude_deg"):
        read_airport_file(spark, tmp_path / "airports.csv")
