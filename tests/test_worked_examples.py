"""Test analyses on small datasets against results calculated by hand from their definitions."""

from datetime import date

from skytally.plans.competition.exits import carrier_exit_impact
from skytally.plans.competition.services import carrier_entry_effect
from skytally.plans.dashboard.cut import (
    find_routes_missing_from_map,
    compute_top_routes_coverage,
)
from skytally.plans.layers.marts import routes_monthly
from skytally.plans.quality.completeness import find_unbalanced_airports
from skytally.plans.quality.plausibility import detect_traffic_anomalies
from skytally.plans.quality.repair import REPAIR_LOG_TABLE, repair_filings
from skytally.plans.revisions.changes import (
    summarize_late_filings,
    estimate_final_traffic,
)
from skytally.plans.traffic.operations import decompose_growth, select_top_cargo_lanes
from skytally.schema import (
    CARRIER,
    DELIVERY_DATE,
    MONTH,
    ORIGIN,
    RAW_COLUMNS,
    RAW_SCHEMA,
    TABLE_SCHEMAS,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import make_raw_row, frame, staged

# Synthetic rows that every analysis must ignore: a repeated header, a whitespace row and an all-null row.
JUNK_ROWS = [
    {name: name.upper() for name in RAW_COLUMNS},
    dict.fromkeys(RAW_COLUMNS, " "),
    dict.fromkeys(RAW_COLUMNS),
]


def flights(spark, *rows: dict):
    return staged(spark, [*JUNK_ROWS, *rows])


def make_archive(spark, deliveries: dict[date, list[dict]]):
    rows = [
        row | {DELIVERY_DATE: day}
        for day, batch in deliveries.items()
        for row in [*JUNK_ROWS, *batch]
    ]
    return frame(spark, rows, TABLE_SCHEMAS["stats_archive"])


def test_routes_missing_from_map(spark):
    flights_df = flights(
        spark,
        make_raw_row(destination="MAP1", paid=100, free=0),
        make_raw_row(destination="MAP2", paid=90, free=0),
        make_raw_row(
            destination="SPLT", paid=70, free=0, aeroporto_de_destino_nome="São"
        ),
        make_raw_row(
            destination="SPLT", paid=60, free=1, aeroporto_de_destino_nome="Sao"
        ),
        make_raw_row(destination="NULL", paid=150, free=" "),
        make_raw_row(destination="NULL", paid=10, free=0, month=2),
    )
    expected = [
        (2019, "AAAA", "NULL", 160, 1, 150, 1),
        (2019, "AAAA", "SPLT", 131, 2, 0, 2),
    ]
    assert_same_rows(
        find_routes_missing_from_map(routes_monthly(flights_df), limit=2), expected
    )


def test_unbalanced_airports(spark):
    def make_round_trip(carrier: str, outbound: int, inbound: int | str) -> list[dict]:
        inbound_row = make_raw_row(
            carrier=carrier, origin="BBBB", destination="AAAA", departures=inbound
        )
        return [make_raw_row(carrier=carrier, departures=outbound), inbound_row]

    # An imbalance of exactly 20%, or of four flights, is within tolerance.
    cases = [("FIFTH", 25, 20), ("FEW", 5, 1), ("OVER", 24, 19), ("LOST", 5, "n/d")]
    flights_df = flights(
        spark, *(row for case in cases for row in make_round_trip(*case))
    )
    expected = [
        ("OVER", "AAAA", 2019, 1, 24, 19, 5),
        ("OVER", "BBBB", 2019, 1, 19, 24, -5),
        ("LOST", "AAAA", 2019, 1, 5, 0, 5),
        ("LOST", "BBBB", 2019, 1, 0, 5, -5),
    ]
    assert_same_rows(find_unbalanced_airports(flights_df), expected)


def test_final_traffic_estimate(spark):
    def make_monthly_rows(*paid: int) -> list[dict]:
        return [
            make_raw_row(month=month, paid=value) for month, value in enumerate(paid, 1)
        ]

    batches = [
        make_monthly_rows(100),
        make_monthly_rows(140, 200),
        make_monthly_rows(154, 310, 400),
    ]
    archive_df = make_archive(
        spark, {date(2019, month, 20): batch for month, batch in enumerate(batches, 2)}
    )
    # Totals grew by a factor of 450 / 300 from a lag of one month to two, and 154 / 140 from two to three.
    expected = [(2019, 1, 154, 3, 1.0, 154.0), (2019, 2, 310, 2, 1.1, 341.0)]
    expected.append((2019, 3, 400, 1, 1.65, 660.0))
    assert_same_rows(estimate_final_traffic(archive_df), expected)


def test_growth_decomposition(spark):
    flights_df = flights(
        spark,
        make_raw_row(year=2018, departures=10, km=1000, ask=100_000, rpk=40_000),
        make_raw_row(year=2019, departures=40, km=4000, ask=200_000, rpk=160_000),
        make_raw_row(year=2019, departures=5, km=500, ask="NaN", rpk=9),
        make_raw_row(year=2021, departures=1, km=1, ask=1, rpk=1),
    )
    # Departures quadruple, aircraft size halves and load factor doubles; each doubling adds 60,000 RPK.
    expected = ("C1", 2019, 160_000.0, 120_000.0, 120_000.0, 0.0, -60_000.0, 60_000.0)
    assert_same_rows(decompose_growth(flights_df), [expected])


def test_carrier_entry_effect(spark):
    flights_df = flights(
        spark,
        make_raw_row(carrier="GONE", year=2018, month=2, paid=1000),
        make_raw_row(carrier="OLD", year=2018, month=3, paid=30),
        make_raw_row(carrier="OLD", year=2019, month=2, paid=20),
        make_raw_row(carrier="NEW", year=2019, month=1, paid=999, departures=0),
        make_raw_row(carrier="NEW", year=2019, month=3, paid=40),
        make_raw_row(carrier="NEW", year=2020, month=2, paid="NaN"),
        make_raw_row(carrier="OLD", year=2020, month=2, paid=35),
        make_raw_row(carrier="OLD", year=2020, month=3, paid=999),
    )
    expected = [
        ("OLD", "AAAA", "BBBB", date(2018, 3, 1), 1, 1000, 50, 0, 0.05),
        ("NEW", "AAAA", "BBBB", date(2019, 3, 1), 1, 50, 40, 35, 1.5),
    ]
    assert_same_rows(carrier_entry_effect(flights_df), expected)


def test_late_filings(spark):
    baseline = make_raw_row(month=1)
    on_time = make_raw_row(month=2, paid=7)
    late = make_raw_row(carrier=None, paid=3)
    revised = make_raw_row(month=2, paid=99)
    deliveries = {
        date(2019, 2, 20): [baseline],
        date(2019, 3, 20): [baseline, on_time, on_time],
        date(2019, 3, 31): [baseline, late],
        date(2019, 4, 20): [
            revised,
            make_raw_row(month=3),
            make_raw_row(carrier="C2", month=2),
        ],
    }
    expected = [("C1", 0, 2, 14), (None, 2, 1, 3), ("C2", 2, 1, 0)]
    assert_same_rows(summarize_late_filings(make_archive(spark, deliveries)), expected)


def test_top_routes_coverage(spark):
    route_passengers = enumerate([40, 20, 20, 20])
    flights_df = flights(
        spark,
        *(
            make_raw_row(destination=f"D{index}", paid=paid, free=0)
            for index, paid in route_passengers
        ),
        make_raw_row(destination="UNKNOWN", paid=500),
        make_raw_row(year=2020, paid=5),
    )
    expected = [(2019, 5, 100, 60, 0.6, 3), (2020, 1, 0, 0, None, None)]
    assert_same_rows(
        compute_top_routes_coverage(routes_monthly(flights_df), limit=2), expected
    )


def test_traffic_anomalies(spark):
    series = {
        "FAR": [98, 100, 102, 104, 106, 1003],
        "EDGE": [98, 100, 102, 104, 106, 121],
        "FLAT": [100, 100, 100, 100, 100, 900],
        "SHORT": [98, 100, 102, 104, "NaN", 1003],
    }
    rows = (
        make_raw_row(carrier=carrier, month=month, paid=paid)
        for carrier, values in series.items()
        for month, paid in enumerate(values, 1)
    )
    expected = [("FAR", "AAAA", "BBBB", 2019, 6, 1003, 103.0, 3.0, 300.0)]
    assert_same_rows(detect_traffic_anomalies(flights(spark, *rows)), expected)


def test_top_cargo_lanes_breaks_ties_at_limit(spark):
    flights_df = flights(
        spark,
        make_raw_row(
            carga_paga_kg=600, carga_gratis_kg="NaN", correio_kg=150, assentos=0
        ),
        make_raw_row(carga_paga_kg="inf", carga_gratis_kg=250),
        *(
            make_raw_row(destination=f"D{index:03}", carga_paga_kg=500 - index)
            for index in range(148)
        ),
        make_raw_row(origin="a", destination="A", correio_kg=5),
        make_raw_row(origin="Z", destination="b", correio_kg=5),
        make_raw_row(origin="Z", destination="Y", correio_kg=5, assentos=9),
        make_raw_row(year=2020, carga_paga_kg=0),
    )
    expected = [(2019, "AAAA", "BBBB", 1, 1000.0, 150.0, 0.75)]
    expected += [
        (2019, "AAAA", f"D{n:03}", n + 2, 500.0 - n, 0.0, 0.0) for n in range(148)
    ]
    assert_same_rows(
        select_top_cargo_lanes(flights_df),
        [*expected, (2019, "Z", "Y", 150, 5.0, 5.0, 0.0)],
    )


def test_carrier_exit_impact(spark, either_size):
    flights_df = flights(
        spark,
        make_raw_row(carrier="C1", paid=80, assentos=100),
        make_raw_row(carrier="C1", paid=-5, assentos=" "),
        make_raw_row(carrier="C2", paid=10, assentos=60),
        make_raw_row(carrier="C3", paid=100, assentos=50),
        make_raw_row(carrier="C1", month=2, paid=7, assentos=100),
        make_raw_row(carrier="C2", origin="BBBB", destination="AAAA", paid=1),
        make_raw_row(carrier="C2", destination="CCCC", paid=2),
        make_raw_row(carrier="C3", destination="CCCC", assentos=9, departures=0),
        make_raw_row(carrier="", assentos=999),
    )
    expected = [(2019, "C1", 87, 50, 37, 0, 0), (2019, "C2", 13, 10, 3, 2, 1)]
    assert_same_rows(
        carrier_exit_impact(flights_df), [*expected, (2019, "C3", 100, 70, 30, 0, 0)]
    )


def test_filing_repair(spark, warehouse):
    rows = [
        make_raw_row(
            carrier="C1", name="One", ask="1.5", aeroporto_de_destino_nome="Town"
        ),
        make_raw_row(
            carrier=" c1", name="One", ask=" 1,5", aeroporto_de_destino_nome="Town"
        ),
        make_raw_row(
            month=2,
            carrier=None,
            name="One",
            origin=" ",
            aeroporto_de_origem_nome="Town",
        ),
        make_raw_row(month=3, carrier="", name="Town", paid="1,0", ask="1.000,5"),
        make_raw_row(month=4, carrier=None, name="One", year=2020),
        *(make_raw_row(month=5, carrier=code, name="Two") for code in ("X", "é", None)),
    ]
    expected = [
        (1, "C1", "AAAA", 1.5, 2, 1),
        (2, "C1", "BBBB", None, 1, 1),
        (3, None, "AAAA", None, 1, 1),
        (4, None, "AAAA", None, 1, 0),
        *((5, code, "AAAA", None, 1, 0) for code in ("X", "é", None)),
    ]
    expected_log = [
        (1, CARRIER, " c1", "C1"),
        (1, "ask", " 1,5", "1.5"),
        (2, CARRIER, None, "C1"),
    ]
    expected_log += [(2, ORIGIN, " ", "BBBB"), (3, CARRIER, "", None)]
    for _ in range(2):
        repaired_df = repair_filings(
            warehouse, frame(spark, [*JUNK_ROWS, *rows], RAW_SCHEMA)
        )
        actual_df = repaired_df.select(
            MONTH, CARRIER, ORIGIN, "ask", "source_rows", "repaired_rows"
        )
        assert_same_rows(actual_df, expected)
        log_df = warehouse.table(REPAIR_LOG_TABLE)
        assert_same_rows(
            log_df.select(MONTH, "column_name", "raw_text", "new_value"), expected_log
        )
