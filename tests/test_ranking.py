"""Test ranks, running totals and group totals on skewed data against a Python reference."""

import random
from itertools import accumulate
from math import inf

import pytest
from pyspark.sql import functions as F

from skytally.operators.aggregates import roll_up, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.operators.ranking import (
    top_n_per_group,
    weighted_median,
    with_rank,
    with_running_totals,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import frame, get_physical_plan

_chance = random.Random(0)
ROWS = [
    (
        _chance.choice(["hot"] * 8 + ["cold", None]),
        index,
        _chance.choice([0] * 9 + [-3, 5, index]),
    )
    for index in range(2000)
]


@pytest.fixture(scope="module")
def rows(spark):
    return frame(spark, ROWS, "key string, id bigint, value bigint")


def ordered_groups() -> list[list[tuple]]:
    groups = ([row for row in ROWS if row[0] == key] for key in ("hot", "cold", None))
    return [sorted(group, key=lambda row: (-row[2], row[1])) for group in groups]


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(rows, limit):
    top_df = top_n_per_group(rows, ["key"], [F.desc("value"), "id"], limit, "rank")
    expected = [
        (*row, rank)
        for group in ordered_groups()
        for rank, row in enumerate(group[:limit], 1)
    ]
    assert_same_rows(top_df, expected)


def test_running_totals(rows, either_size):
    order_by = [F.desc("value"), "id"]
    totals = with_running_totals(
        checkpoint_with_metrics(rows),
        ["key"],
        order_by,
        place=F.lit(1),
        sum=F.col("value"),
    )
    expected = [
        (*row, row_number, running_total)
        for group in ordered_groups()
        for row_number, (row, running_total) in enumerate(
            zip(group, accumulate(row[2] for row in group)), 1
        )
    ]
    assert_same_rows(totals.frame, expected)


def test_ties_share_a_rank(rows, either_size):
    expected = [
        (*row, 1 + sum(other[2] > row[2] for other in group))
        for group in ordered_groups()
        for row in group
    ]
    ranked_df = with_rank(checkpoint_with_metrics(rows), ["key"], "value", "rank").frame
    assert_same_rows(ranked_df, expected)


def test_group_totals_are_added_to_each_row(rows, either_size):
    expected = [(*row, len(group)) for group in ordered_groups() for row in group]
    assert_same_rows(
        with_group_totals(
            checkpoint_with_metrics(rows), ["key"], size=F.count("*")
        ).frame,
        expected,
    )


def test_group_totals_avoid_window_and_broadcast_for_large_input(
    rows, nothing_is_small
):
    plan = get_physical_plan(
        with_group_totals(
            checkpoint_with_metrics(rows), ["key"], size=F.count("*")
        ).frame
    )
    assert "Window" not in plan
    assert "Broadcast" not in plan


def test_weighted_median_is_exact_with_skewed_bins(spark, either_size):
    skewed_rows = [(None, 1 + index / 1e7, 1) for index in range(1000)] + [
        (None, 0.0, 100)
    ]
    input_rows = [
        *skewed_rows,
        ("even", 1.0, 2),
        ("even", 9.0, 2),
        ("odd", 1.0, 2),
        ("odd", inf, 3),
    ]
    input_df = frame(spark, input_rows, "key string, x double, n bigint")
    medians_df = weighted_median(input_df, ["key"], "x", "n")
    expected = [(None, 1100, skewed_rows[449][1]), ("even", 4, 1.0), ("odd", 5, inf)]
    assert_same_rows(medians_df, expected, tolerance=0)


def test_roll_up_skips_nan_and_returns_zero_for_all_null_values(spark):
    input_rows = [(None, None, 1.0), (None, None, float("nan")), ("a", 2, None)]
    totals_df = roll_up(
        frame(spark, input_rows, "key string, n bigint, x double"), ["key"], ["n", "x"]
    )
    assert_same_rows(totals_df, [(None, 0, 1.0), ("a", 2, 0.0)])
