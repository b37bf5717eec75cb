"""Test that sketch estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from math import isfinite

from skytally.catalog import jobs
from skytally.operators.heavy_hitters import find_heavy_hitters
from skytally.plans.sketches.estimates import (
    QUANTILES,
    build_hll_sketches,
    roll_up_sketches,
)
from skytally.schema import (
    CARRIER,
    DESTINATION,
    MONTH,
    FLIGHT_NATURE,
    ORIGIN,
    PAID_PASSENGERS,
    SERVICE_KEYS,
    YEAR,
)
from skytally.session import changed_settings
from tests.support.compare import sql_rows
from tests.support.frames import frame


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_heavy_hitters(
    estimates: list, weights: Counter, share: float, error: float
) -> None:
    group_totals = Counter()
    for (group, *_), weight in weights.items():
        group_totals[group] += weight
    for *key, group_weight, estimate in estimates:
        assert group_weight == group_totals[key[0]]
        assert 0 <= weights[tuple(key)] - estimate <= error * group_weight
        assert weights[tuple(key)] >= (share - error) * group_weight
    expected_keys = {
        key for key, weight in weights.items() if weight >= share * group_totals[key[0]]
    }
    assert expected_keys and expected_keys <= {tuple(row[:-2]) for row in estimates}


def test_distinct_counts_at_every_grain(spark, awkward_dir):
    groups = defaultdict(list)
    for row in sql_rows("routed_flights", awkward_dir):
        if row[CARRIER] is not None:
            for key in [
                (origin, year)
                for origin in (row[ORIGIN], None)
                for year in (row[YEAR], None)
            ]:
                groups[key].append(tuple(row[name] for name in SERVICE_KEYS))
    estimates = jobs()["approx_distinct_rollup"](spark, awkward_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(groups))
    for row in estimates:
        services = groups[row[:2]]
        assert row.row_count == len(services)
        assert_close_count(row.carriers, len({service[0] for service in services}))
        assert_close_count(row.services, len(set(services)))


def test_hll_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    flights_df = spark.range(300_000).selectExpr(
        f"'HUB' as {ORIGIN}",
        f"string(id % 7) as {DESTINATION}",
        f"string(id % 20000) as {CARRIER}",
        f"2019 as {YEAR}",
        f"id % 3 as {MONTH}",
    )
    sketches_df = build_hll_sketches(flights_df)
    # A sketch uses at most one byte per register plus a short header, regardless of cardinality.
    assert all(len(row.services) <= 2**14 + 64 for row in sketches_df.collect())
    for row in roll_up_sketches(sketches_df).collect():
        assert_close_count(row.carriers, 20_000)
        assert_close_count(row.services, 140_000)


def test_quantiles_are_input_values_within_rank_error(spark, awkward_dir):
    groups = defaultdict(list)
    for row in sql_rows("routes_monthly", awkward_dir):
        if row["load_factor"] is not None and isfinite(row["load_factor"]):
            groups[row[YEAR], row[FLIGHT_NATURE]].append(row["load_factor"])
    estimates = jobs()["approx_load_factor_quantiles"](spark, awkward_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(groups))
    for row in estimates:
        values = groups[row[:2]]
        assert row.route_months == len(values)
        for name, probability in QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                probability - 0.01
            ) * len(values)


def test_heavy_hitter_routes_are_within_error_bounds(spark, awkward_dir):
    weights = Counter()
    for row in sql_rows("routed_flights", awkward_dir):
        weights[row[YEAR], row[ORIGIN], row[DESTINATION]] += max(
            row[PAID_PASSENGERS] or 0, 0
        )
    estimates = jobs()["approx_heavy_routes"](spark, awkward_dir).collect()
    assert_heavy_hitters(estimates, +weights, share=0.005, error=0.0005)


def test_finds_heavy_hitters_when_cardinality_exceeds_counter_capacity(spark):
    rng, weights = random.Random(0), Counter()
    rows = [
        (n % 2, f"I{int(5000 * rng.random() ** 9)}", 1 + n % 9) for n in range(20_000)
    ]
    for group, item, weight in rows:
        weights[group, item] += weight
    input_df = frame(spark, rows, "group bigint, item string, weight bigint")
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000}
    ):
        estimates = find_heavy_hitters(
            input_df, ["group"], ["item"], "weight", 0.025, 0.01
        ).collect()
    assert any(row.estimate < weights[row[:2]] for row in estimates)
    assert_heavy_hitters(estimates, weights, share=0.025, error=0.01)
