"""Test repeated, interrupted and batched updates to the stored marts and history table."""

from datetime import date
from pathlib import Path

import pytest

from skytally.plans.layers.marts import ROUTE_MART, market_monthly, routes_monthly
from skytally.plans.revisions.history import get_snapshot_as_of, upsert_history
from skytally.plans.revisions.period_refresh import PartitionedMarketMart
from skytally.plans.revisions.route_merge import merge_route_mart
from skytally.schema import DELIVERY_DATE, MONTH, TABLE_SCHEMAS, TOTAL_PAID_PASSENGERS
from skytally.sources.files import Location
from tests.support.compare import assert_same_rows
from tests.support.frames import make_raw_row, frame, staged

UNCHANGED_ROW = make_raw_row(month=1, ask="NaN")
OLD_ROWS = [
    UNCHANGED_ROW,
    make_raw_row(month=2, paid=2),
    make_raw_row(month=3),
    make_raw_row(month=5, ask=1),
]
NEW_ROWS = [
    UNCHANGED_ROW,
    make_raw_row(month=2, paid=3),
    make_raw_row(month=4),
    make_raw_row(month=5, ask=1 + 1e-12),
]


def actions_by_month(report_df) -> dict:
    return dict(report_df.select(MONTH, "action").collect())


def assert_stored_mart_matches(flights_df, mart_dir: Path) -> None:
    expected_df = market_monthly(flights_df)
    stored_df = flights_df.sparkSession.read.parquet(str(mart_dir))
    assert_same_rows(stored_df.select(*expected_df.columns), expected_df)


def test_merge_applies_changes_and_is_idempotent(spark, warehouse):
    old_df, new_df = (
        routes_monthly(staged(spark, rows)) for rows in (OLD_ROWS, NEW_ROWS)
    )
    assert set(actions_by_month(merge_route_mart(warehouse, old_df)).values()) == {
        "inserted"
    }
    expected = {1: "kept", 2: "updated", 3: "deleted", 4: "inserted", 5: "kept"}
    assert actions_by_month(merge_route_mart(warehouse, new_df)) == expected
    assert actions_by_month(merge_route_mart(warehouse, new_df)) == dict.fromkeys(
        [1, 2, 4, 5], "kept"
    )
    assert_same_rows(warehouse.table(ROUTE_MART), new_df)


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    def list_data_files() -> set[Path]:
        return set(tmp_path.glob("mart/*/*/*.parquet"))

    mart = PartitionedMarketMart(spark, tmp_path / "mart")
    new_df = staged(spark, NEW_ROWS)
    mart.refresh(staged(spark, OLD_ROWS))
    files_before = list_data_files()
    expected = {1: "untouched", 2: "rebuilt", 3: "dropped", 4: "added", 5: "rebuilt"}
    assert actions_by_month(mart.refresh(new_df)) == expected
    assert {file.parent.name for file in files_before & list_data_files()} == {"mes=1"}
    assert_same_rows(mart.read(), market_monthly(new_df))
    assert_stored_mart_matches(new_df, tmp_path / "mart")
    assert not (tmp_path / "mart/ano=2019/mes=3").exists()

    files_before = list_data_files()
    assert set(actions_by_month(mart.refresh(new_df)).values()) == {"untouched"}
    assert list_data_files() == files_before


@pytest.mark.parametrize("moves", [1, 4])
def test_refresh_recovers_from_failure_between_partition_moves(
    spark, tmp_path, monkeypatch, moves
):
    mart = PartitionedMarketMart(spark, tmp_path / "mart")
    new_df = staged(spark, NEW_ROWS)
    mart.refresh(staged(spark, [*OLD_ROWS, make_raw_row(year=1999)]))
    allowed_moves = iter([Location.move_to] * moves)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Location, "move_to", lambda *args: next(allowed_moves)(*args))
        mart.refresh(new_df)
    mart.refresh(new_df)
    assert_stored_mart_matches(new_df, tmp_path / "mart")


def test_refresh_restores_partition_with_missing_files(spark, tmp_path):
    mart = PartitionedMarketMart(spark, tmp_path / "mart")
    flights_df = staged(spark, OLD_ROWS)
    mart.refresh(flights_df)
    for file in tmp_path.glob("mart/ano=2019/mes=2/*.parquet"):
        file.unlink()
    assert actions_by_month(mart.refresh(flights_df))[2] == "added"
    assert_same_rows(mart.read(), market_monthly(flights_df))


def test_history_upsert_tracks_versions_and_is_idempotent(spark, warehouse):
    delivery_dates = [date(2020, month, 20) for month in range(1, 6)]
    raw_rows = [
        make_raw_row(paid=5),
        make_raw_row(paid=5),
        make_raw_row(year="ANO"),
        make_raw_row(paid=5),
        make_raw_row(),
    ]
    rows = [
        row | {DELIVERY_DATE: delivery_date}
        for row, delivery_date in zip(raw_rows, delivery_dates)
    ]
    archive_df = frame(spark, rows, TABLE_SCHEMAS["stats_archive"])
    for delivery_date in delivery_dates:
        upsert_history(warehouse, archive_df, [delivery_date])
        upsert_history(warehouse, archive_df, [delivery_date])

    history_df = upsert_history(warehouse, archive_df, delivery_dates)
    expected = [
        (delivery_dates[0], delivery_dates[2], 1, 5),
        (delivery_dates[3], delivery_dates[4], 2, 5),
        (delivery_dates[4], None, 3, None),
    ]
    assert_same_rows(
        history_df.select("valid_from", "valid_to", "version", TOTAL_PAID_PASSENGERS),
        expected,
    )
    assert_same_rows(
        get_snapshot_as_of(history_df, date(2020, 3, 19)).select(TOTAL_PAID_PASSENGERS),
        [(5,)],
    )
    assert get_snapshot_as_of(history_df, date(2020, 3, 20)).isEmpty()
    with pytest.raises(ValueError, match="older"):
        upsert_history(warehouse, archive_df, [date(2020, 2, 1)])
