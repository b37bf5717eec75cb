"""Test that streams match batch results regardless of arrival order, batching or failures."""

import re
from datetime import date
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from skytally.plans.layers.marts import routes_monthly
from skytally.plans.layers.staging import stage
from skytally.schema import (
    DELIVERY_DATE,
    FLIGHT_NATURE,
    RAW_SCHEMA,
    TOTAL_PAID_PASSENGERS,
    YEAR,
)
from skytally.sources.warehouse import Warehouse
from skytally.streaming import alerts, ingest, marts
from skytally.streaming.runtime import StreamOptions
from tests.support.awkward_data import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.frames import make_raw_row, frame, write_table

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


class FailingWarehouse(Warehouse):
    """Warehouse that fails after persisting a change, before Spark commits the micro-batch."""

    def expose(self, name: str):
        raise OSError("Made-up failure for the test.")


def write_to_inbox(inbox, table: str, rows: list[dict]) -> None:
    write_table(inbox / f"{len(list(inbox.glob('*')))}.parquet", table, rows)


def make_delivery_row(day: int, **overrides) -> dict:
    return make_raw_row(**overrides) | {DELIVERY_DATE: date(2020, 1, day)}


@pytest.mark.parametrize(
    "job, source, start, table",
    [
        (
            "routes_monthly",
            "flight_stats",
            marts.start_route_mart,
            marts.LIVE_ROUTES_TABLE,
        ),
        (
            "latest_delivery",
            "stats_archive",
            marts.start_latest_market,
            marts.LATEST_MARKET_TABLE,
        ),
        (
            "distinct_rows",
            "stats_archive",
            ingest.start_distinct_rows,
            ingest.DISTINCT_ROWS_TABLE,
        ),
        (
            "revision_alerts",
            "stats_archive",
            alerts.start_revision_alerts,
            alerts.ALERTS_TABLE,
        ),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_failure(
    spark, warehouse, tmp_path, awkward_dir, job, source, start, table
):
    inbox = tmp_path / "inbox"
    rows = generate_edge_case_tables()[source]
    write_to_inbox(inbox, source, rows[0::3])
    start(warehouse, inbox).awaitTermination()
    write_to_inbox(inbox, source, rows[1::3])
    write_to_inbox(inbox, source, rows[2::3])
    with pytest.raises(StreamingQueryException, match="Made-up failure"):
        start(
            FailingWarehouse(spark, warehouse.root), inbox, ONE_FILE_PER_BATCH
        ).awaitTermination()
    start(warehouse, inbox, ONE_FILE_PER_BATCH).awaitTermination()
    assert_matches_sql(warehouse.table(table), f"stream_{job}", awkward_dir)


def test_route_mart_shuffles_string_keys_as_one_column_without_sorting(
    warehouse, tmp_path, capsys
):
    write_to_inbox(tmp_path / "inbox", "flight_stats", [make_raw_row()])
    query = marts.start_route_mart(warehouse, tmp_path / "inbox")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    assert len(shuffles) == 2
    assert not any("aeroporto" in shuffle for shuffle in shuffles)
    assert "Sort" not in plan and "ObjectHashAggregate" not in plan


def test_route_mart_keeps_edge_case_string_keys_distinct_across_batches(
    spark, warehouse, tmp_path
):
    # Synthetic edge-case strings. The last three hex values are deliberately invalid UTF-8.
    strings = [
        "",
        " ",
        "null",
        '","',
        "\\",
        "\0\n",
        "\N{GRINNING FACE}",
        "\N{REPLACEMENT CHARACTER}",
    ]
    hex_natures = [
        None,
        *(text.encode().hex() for text in strings),
        "c3",
        "ff",
        "eda080",
    ]
    cases = product(hex_natures, [None, ""], [None, "", "C1", "C1"])
    rows = [
        make_raw_row(
            nature=nature, aeroporto_de_origem_nome=name, carrier=carrier, paid=index
        )
        for index, (nature, name, carrier) in enumerate(cases)
    ]
    inbox = str(tmp_path / "inbox")
    hex_columns = {FLIGHT_NATURE: F.hex(FLIGHT_NATURE)}
    for batch_rows in ([], rows[::3], rows):
        raw_df = frame(spark, batch_rows, RAW_SCHEMA).withColumn(
            FLIGHT_NATURE, F.unhex(FLIGHT_NATURE).cast("string")
        )
        raw_df.write.parquet(inbox, mode="append")
        marts.start_route_mart(warehouse, inbox).awaitTermination()
        stored_df = warehouse.table(marts.LIVE_ROUTES_TABLE)
        expected_df = routes_monthly(stage(spark.read.parquet(inbox)))
        assert stored_df.dtypes == expected_df.dtypes
        assert_same_rows(
            stored_df.withColumns(hex_columns), expected_df.withColumns(hex_columns)
        )
    assert stored_df.count() == 2 * len(hex_natures)


def test_newer_delivery_replaces_the_mart_and_an_older_one_is_ignored(
    warehouse, tmp_path
):
    def process_batch(*rows: dict) -> list[tuple]:
        write_to_inbox(tmp_path / "inbox", "stats_archive", list(rows))
        marts.start_latest_market(warehouse, tmp_path / "inbox").awaitTermination()
        return (
            warehouse.table(marts.LATEST_MARKET_TABLE)
            .select(YEAR, TOTAL_PAID_PASSENGERS)
            .collect()
        )

    assert process_batch(make_delivery_row(1, year=2001, paid=1)) == [(2001, 1)]
    assert process_batch(
        make_delivery_row(3, paid=10), make_delivery_row(1, paid=1)
    ) == [(2019, 10)]
    assert process_batch(make_delivery_row(2, paid=500)) == [(2019, 10)]
    assert process_batch(make_delivery_row(3, paid=10)) == [(2019, 20)]
    assert process_batch(make_delivery_row(4, year="ANO")) == []


def test_alert_from_partial_delivery_is_retracted(warehouse, tmp_path):
    def process_batch(*rows: dict) -> list[tuple]:
        write_to_inbox(tmp_path / "inbox", "stats_archive", list(rows))
        alerts.start_revision_alerts(warehouse, tmp_path / "inbox").awaitTermination()
        open_alerts_df = warehouse.table(alerts.ALERTS_TABLE)
        return open_alerts_df.select("first_passengers", "last_passengers").collect()

    assert process_batch(
        make_delivery_row(1, paid=100), make_delivery_row(2, paid=60)
    ) == [(100, 60)]
    assert process_batch(make_delivery_row(2, paid=45)) == []
    assert process_batch(make_delivery_row(2, paid=1)) == [(100, 106)]
