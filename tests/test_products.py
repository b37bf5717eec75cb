"""Test the marts and dashboard products against hand-computed results for ten rows."""

import pytest
from pyspark.errors import ArithmeticException

from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.dashboard import products
from skytally.plans.layers.coordinates import get_airport_coordinates
from skytally.plans.layers.marts import market_monthly, routes_monthly
from skytally.schema import (
    CARRIER_NAME,
    ENDPOINT_COLUMNS,
    NATIONALITY,
    FLIGHT_NATURE,
    ROUTE_KEYS,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import make_raw_row, frame, staged

FIELDS = "year month nature carrier origin destination paid free ask rpk".split()
ROWS = [
    (2019, 1, "DOM", "C1", "AAAA", "BBBB", 100, 10, 1000, 800),
    (2019, 1, "DOM", "C2", "AAAA", "BBBB", 50, "", 1000, 400),
    (2019, 2, "DOM", "C1", "AAAA", "BBBB", 50, "", 500, 450),
    (2019, 2, "DOM", "C3", "AAAA", "BBBB", "n/d", "", 0, 0),
    (2019, 1, "DOM", "C1", "BBBB", "AAAA", 160, 0, 0, 50),
    (2019, 1, "INT", "C2", "XXXX", "AAAA", 0, 5, 100, ""),
    (2019, 1, "DOM", "C1", "", "BBBB", 7, 0, 10, 5),
    (
        "ANO",
        "MES",
        "NATUREZA",
        "EMPRESA",
        "ORIGEM",
        "DESTINO",
        "PAGOS",
        "GRATIS",
        "ASK",
        "RPK",
    ),
    (2019, "", "DOM", "C1", "AAAA", "BBBB", 999, 0, 1, 1),
    (2020, 1, "DOM", "C1", "AAAA", "BBBB", 40, 0, 400, 100),
]
AIRPORT_LOCATIONS = {
    "AAAA": {"state": "SP", "region": "SUDESTE"},
    "BBBB": {"state": "BA", "region": "NORDESTE"},
}
FOREIGN_LOCATION = {"state": " ", "region": " "}
AIRPORTS = [
    (1, "AAAA", None, -46.0),
    (2, "AAAA", -23.5, -46.5),
    (3, "AAAA", -30.0, -50.0),
    (4, "BBBB", -13.0, -38.25),
    (5, None, 1.0, 1.0),
]
OMITTED_COLUMNS = (
    FLIGHT_NATURE,
    "total_carga_paga_kg",
    *(name for name in ENDPOINT_COLUMNS if name not in ROUTE_KEYS),
)


@pytest.fixture(scope="module")
def flights(spark):
    return staged(
        spark,
        [
            make_raw_row(
                **dict(zip(FIELDS, row)),
                **AIRPORT_LOCATIONS.get(row[4], FOREIGN_LOCATION)
            )
            for row in ROWS
        ],
    )


@pytest.fixture(scope="module")
def coordinates(spark):
    schema = "line_no bigint, ident string, latitude_deg double, longitude_deg double"
    return get_airport_coordinates(frame(spark, AIRPORTS[::-1], schema))


def carrier_lists(flights, limit: int = 5):
    top_routes = products.get_top_route_keys(routes_monthly(flights))
    return products.build_route_carrier_share(flights, top_routes, limit).select(
        "route_key", "empresas"
    )


def test_route_mart(flights):
    expected = [
        (2019, 1, "AAAA", "BBBB", 2, 2, 150, 10, 160, 2000.0, 1200.0, 0.6),
        (2019, 2, "AAAA", "BBBB", 2, 2, 50, None, None, 500.0, 450.0, 0.9),
        (2019, 1, "BBBB", "AAAA", 1, 1, 160, 0, 160, 0.0, 50.0, None),
        (2019, 1, "XXXX", "AAAA", 1, 1, 0, 5, 5, 100.0, None, None),
        (2020, 1, "AAAA", "BBBB", 1, 1, 40, 0, 40, 400.0, 100.0, 0.25),
    ]
    assert_same_rows(routes_monthly(flights).drop(*OMITTED_COLUMNS), expected)


def test_market_mart_includes_rows_with_missing_airport(flights):
    expected = [
        (2019, 1, "DOM", "C1", 3, 267, 1010.0, 855.0),
        (2019, 1, "DOM", "C2", 1, 50, 1000.0, 400.0),
        (2019, 1, "INT", "C2", 1, 0, 100.0, None),
        (2019, 2, "DOM", "C1", 1, 50, 500.0, 450.0),
        (2019, 2, "DOM", "C3", 1, None, 0.0, 0.0),
        (2020, 1, "DOM", "C1", 1, 40, 400.0, 100.0),
    ]
    assert_same_rows(market_monthly(flights).drop(CARRIER_NAME, NATIONALITY), expected)


def test_annual_total_excludes_months_with_null_free_passengers(flights, coordinates):
    coords_a = (-23.5, -46.5)
    coords_b = (-13.0, -38.25)
    expected = [
        (
            2019,
            "AAAA",
            "BBBB",
            4,
            200,
            10,
            160,
            2500.0,
            1650.0,
            0.66,
            *coords_a,
            *coords_b,
        ),
        (2019, "BBBB", "AAAA", 1, 160, 0, 160, 0.0, 50.0, None, *coords_b, *coords_a),
        (2019, "XXXX", "AAAA", 1, 0, 5, 5, 100.0, 0.0, 0.0, None, None, *coords_a),
        (2020, "AAAA", "BBBB", 1, 40, 0, 40, 400.0, 100.0, 0.25, *coords_a, *coords_b),
    ]
    top_routes_df = products.build_top_routes_annual(
        routes_monthly(flights), coordinates
    )
    assert_same_rows(top_routes_df.drop(*OMITTED_COLUMNS), expected)


def test_top_routes_break_ties_by_lowest_key(flights):
    top_routes_df = products.get_top_route_keys(routes_monthly(flights), limit=1).frame
    assert_same_rows(top_routes_df, [(2019, "AAAA", "BBBB"), (2020, "AAAA", "BBBB")])


def test_route_carrier_share(flights):
    busiest_route_carriers = [
        ("C1", None, 150, 0.75),
        ("C2", None, 50, 0.25),
        ("C3", None, 0, None),
    ]
    expected = [
        ("2019|AAAA|BBBB", busiest_route_carriers),
        ("2019|BBBB|AAAA", [("C1", None, 160, 1.0)]),
        ("2019|XXXX|AAAA", [("C2", None, 0, None)]),
        ("2020|AAAA|BBBB", [("C1", None, 40, 1.0)]),
    ]
    assert_same_rows(carrier_lists(flights), expected)


def test_share_total_includes_unlisted_carriers_and_deduplicates_top_routes(spark):
    passenger_counts = [
        ("C4", "DOM", 40),
        ("C3", "INT", 20),
        ("C2", "DOM", 20),
        (None, "DOM", 20),
    ]
    flights = staged(
        spark,
        [
            make_raw_row(carrier=carrier, nature=nature, paid=paid)
            for carrier, nature, paid in passenger_counts
        ],
    )
    top_routes = checkpoint_with_metrics(
        products.select_top_routes(routes_monthly(flights))
    )
    assert top_routes.rows == 2
    shares_df = products.build_route_carrier_share(flights, top_routes, limit=2).select(
        "empresas"
    )
    assert_same_rows(shares_df, [([("C4", None, 40, 0.4), ("C2", None, 20, 0.2)],)])


def test_regional_totals_include_only_origins_with_a_state(flights):
    expected = [
        (2019, 1, "BA", "NORDESTE", 1, 160, 0, 160, 0.0, 50.0, None),
        (2019, 1, "SP", "SUDESTE", 2, 150, 10, 160, 2000.0, 1200.0, 0.6),
        (2019, 2, "SP", "SUDESTE", 2, 50, 0, 0, 500.0, 450.0, 0.9),
        (2020, 1, "SP", "SUDESTE", 1, 40, 0, 40, 400.0, 100.0, 0.25),
    ]
    regional_df = products.build_regional_monthly(routes_monthly(flights))
    assert_same_rows(regional_df.drop("total_carga_paga_kg"), expected)


@pytest.mark.parametrize("mart", [routes_monthly, market_monthly])
def test_total_raises_on_bigint_overflow(spark, mart):
    with pytest.raises(ArithmeticException):
        mart(
            staged(spark, [make_raw_row(paid=2**63 - 1), make_raw_row(paid=1)])
        ).collect()
