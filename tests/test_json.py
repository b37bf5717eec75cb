"""Test that JSON exports are valid, ordered and complete, and overwrite previous output."""

from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from skytally.catalog import jobs
from skytally.functions.json_text import nullify_non_finite
from skytally.operators.ranking import ascending, sort_with_row_number
from skytally.plans.dashboard.bulk import all_routes, export_records
from skytally.plans.layers.coordinates import ENDPOINT_COORDINATE_COLUMNS
from skytally.plans.layers.marts import routes_monthly
from skytally.schema import MONTH, FLIGHT_NATURE, ORIGIN, TOTAL_DEPARTURES
from skytally.session import changed_settings
from skytally.sources import json_files
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.frames import make_raw_row, frame, staged, parse_strict_json

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
SCHEMA = "name string, count bigint, ratio double"
NAMES = [
    "",
    'a "b" \\',
    "line\nbreak",
    "São",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]


def test_non_finite_numbers_become_null_at_every_nesting_level(spark):
    schema = (
        "a double, b array<struct<x:double, y:string>>, c map<string, array<double>>"
    )
    rows = [
        (nan, [{"x": inf, "y": "kept"}, None], {"k": [1.5, -inf]}),
        (2.0, None, None),
    ]
    expected = [(None, [(None, "kept"), None], {"k": [1.5, None]}), (2.0, None, None)]
    assert_same_rows(nullify_non_finite(frame(spark, rows, schema)), expected)


def test_json_array_is_single_valid_document_sorted_by_key(spark, tmp_path):
    path = tmp_path / "out" / "records.json"
    rows = [(None, 1, nan), *((name, None, 0.1) for name in NAMES)]
    json_files.write_json_array(
        frame(spark, [("old", 0, 0.0)] * 50, SCHEMA), path, ["name"]
    )
    with changed_settings(spark, NO_COALESCE_CONF):
        json_files.write_json_array(frame(spark, rows, SCHEMA), path, ["name"])

    expected = [{"name": name, "count": None, "ratio": 0.1} for name in sorted(NAMES)]
    expected.append({"name": None, "count": 1, "ratio": None})
    assert parse_strict_json(path.read_text(encoding="utf-8")) == expected
    assert "São".encode() in path.read_bytes()
    assert [file.name for file in path.parent.iterdir()] == ["records.json"]
    assert_same_rows(
        json_files.read_json_records(spark, path, SCHEMA).drop("record"), expected
    )


def test_json_object_members_follow_requested_sort_order(spark, tmp_path):
    rows = [(10, 'ten|"', [nan]), (9, "nine", [1.0, None]), (11, "eleven", [])]
    members_df = frame(spark, rows, "n int, key string, value array<double>")
    json_files.write_json_object(members_df, tmp_path / "o.json", "key", "value", ["n"])
    expected = [("nine", [1.0, None]), ('ten|"', [None]), ("eleven", [])]
    assert (
        list(parse_strict_json((tmp_path / "o.json").read_text()).items()) == expected
    )
    actual = json_files.read_json_object(spark, tmp_path / "o.json", "array<double>")
    assert_same_rows(actual, expected)


def test_failed_write_preserves_existing_document_even_if_empty(spark, tmp_path):
    json_files.write_json_array(frame(spark, [], SCHEMA), tmp_path / "a.json", ["name"])
    failing_df = spark.range(3).withColumn("name", F.raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        json_files.write_json_array(failing_df, tmp_path / "a.json", ["id"])
    assert parse_strict_json((tmp_path / "a.json").read_text()) == []


def test_json_lines_preserve_order_across_files_and_overwrite_previous_export(
    spark, tmp_path
):
    output_dir = tmp_path / "export"
    json_files.write_json_lines(spark.range(5), output_dir)
    with changed_settings(spark, NO_COALESCE_CONF):
        unsorted_df = spark.range(500).selectExpr("id * 7 % 500 as key")
        numbered_df = sort_with_row_number(unsorted_df, ascending(["key"]), "at")
        json_files.write_json_lines(numbered_df, output_dir)
    files = sorted(output_dir.glob("part-*"))
    records = [
        parse_strict_json(line)
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert len(files) > 1
    assert records == [{"key": key, "at": key + 1} for key in range(500)]


@pytest.mark.parametrize("months", [0, 12])
def test_all_routes_export_is_sorted_by_key_and_includes_coordinates(
    spark, tmp_path, either_size, months
):
    origin_coords = {"AAAA": (1.0, 2.0), "NONE": (None, None)}
    keys = list(product(range(1, months + 1), ["", "DOMÉSTICA", None], origin_coords))
    raw_rows = [
        make_raw_row(month=month, nature=nature, origin=code)
        for month, nature, code in keys
    ]
    routes_df = routes_monthly(
        staged(spark, [make_raw_row(origin=None), *raw_rows[::-1], *raw_rows])
    )
    airports = [("AAAA", 1.0, 2.0), ("BBBB", inf, 4.0)]
    coordinates_df = frame(
        spark, airports, "ident string, latitude_deg double, longitude_deg double"
    )
    with changed_settings(spark, NO_COALESCE_CONF):
        export_records(all_routes(routes_df, coordinates_df), tmp_path / "export")

    files = sorted(tmp_path.glob("export/part-*"))
    records = [
        parse_strict_json(line)
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    checked_columns = (
        MONTH,
        FLIGHT_NATURE,
        ORIGIN,
        TOTAL_DEPARTURES,
        *ENDPOINT_COORDINATE_COLUMNS,
        "position",
    )
    expected = [
        (*key, 2, *origin_coords[key[2]], None, 4.0, position)
        for position, key in enumerate(keys, 1)
    ]
    assert [
        tuple(record[name] for name in checked_columns) for record in records
    ] == expected
    assert all(
        list(row) == [*routes_df.columns, *ENDPOINT_COORDINATE_COLUMNS, "position"]
        for row in records
    )
    assert len(files) > 1 or not months


def test_failed_write_preserves_existing_json_lines_and_leaves_no_temp_files(
    spark, tmp_path
):
    output_dir = tmp_path / "export"
    json_files.write_json_lines(spark.range(5), output_dir)
    failing_df = spark.range(9).withColumn(
        "name", F.when(F.col("id") > 7, F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        json_files.write_json_lines(failing_df, output_dir)
    assert_same_rows(spark.read.json(str(output_dir)), spark.range(5))
    assert not list(tmp_path.glob("_draft*/part-*"))


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        json_files.write_json_lines(spark.range(1), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_market_json_records_match_column_values_exactly(spark, awkward_dir):
    exported_df = jobs()["market_export"](spark, awkward_dir)
    assert_matches_sql(exported_df.drop("record"), "market_records", awkward_dir)
    for *values, record in exported_df.collect():
        parsed = parse_strict_json(record)
        assert list(parsed) == exported_df.columns[:-1]
        assert list(map(repr, parsed.values())) == list(map(repr, values))
