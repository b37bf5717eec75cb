"""Physical plan tests for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from skytally.catalog import jobs
from skytally.plans.dashboard import products
from skytally.plans.layers.marts import market_monthly, read_routes
from skytally.plans.layers.staging import read_flights
from skytally.session import changed_settings
from skytally.sources.tables import read_table
from tests.support.frames import executed_plans, get_physical_plan

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": 100_000}


def test_staging_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(read_flights(spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_market_mart_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, sample_dir
):
    with changed_settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(market_monthly(read_flights(spark, sample_dir)))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 10
    assert plan.count("Exchange") == 1
    assert plan.index("partial_sum") > plan.index("Exchange")


def test_route_filter_is_pushed_down(spark, sample_dir):
    with changed_settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(read_routes(spark, sample_dir))
    assert (
        "Not(EqualTo(aeroporto_de_origem_sigla,))" in plan.partition("PushedFilters")[2]
    )


def test_top_routes_apply_partial_limit_before_shuffle_by_year(spark, sample_dir):
    plan = get_physical_plan(products.select_top_routes(read_routes(spark, sample_dir)))
    assert re.search(
        r"hashpartitioning\(ano#\w+, \d+\).*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "count(distinct" not in plan


def test_top_route_filter_uses_broadcast_join_without_shuffle(spark, sample_dir):
    top_routes = products.get_top_route_keys(read_routes(spark, sample_dir))
    plan = get_physical_plan(
        products.filter_to_top_routes(read_flights(spark, sample_dir), top_routes)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("carrier_efficiency", 1),
        ("measure_rule_violations", 1),
        ("duplicate_filings", 2),
        ("delivery_diff", 1),
        ("layer_reconciliation", 2),
        ("route_concentration", 2),
        ("service_spells", 2),
        ("airport_rolling_year", 2),
        ("route_year_over_year", 2),
        ("traffic_cube", 3),
    ],
)
def test_analysis_scans_once_and_shuffles_only_aggregates(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(jobs()[name](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        shuffles,
        0,
    )
    assert "Aggregate" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name, source, passes, marts",
    [
        ("raw_reload", "Location: .*/delivery-", 2, 0),
        ("full_refresh", "Location: .*/delivery-", 1, 1),
        ("dashboard_export", "flight_stats.parquet", 1, 1),
        ("output_row_counts", "flight_stats.parquet", 1, 1),
        ("refresh_restart", "ano:string", 2, 2),
    ],
)
def test_each_delivery_is_scanned_and_aggregated_once(
    spark, sample_dir, name, source, passes, marts
):
    with changed_settings(spark, UNTRUNCATED_PLAN_CONF), executed_plans(spark) as plans:
        jobs()[name](spark, sample_dir).collect()
    assert sum(bool(re.search(source, plan)) for plan in plans) == passes
    assert sum("partial_sum(passageiros_gratis" in plan for plan in plans) == marts


def test_bulk_export_joins_coordinates_once_during_write(spark, sample_dir):
    with executed_plans(spark) as plans:
        jobs()["all_routes_export"](spark, sample_dir)
    (join_plan,) = (plan for plan in plans if "Join" in plan)
    assert "WriteFiles" in join_plan
    assert not re.search(
        "rangepartitioning.*plan_id|hashpartitioning.*plan_id", join_plan
    )


@pytest.mark.parametrize("files, is_spread", [(1, True), (2, False)])
def test_only_single_row_group_input_is_repartitioned(
    spark, tmp_path, files, is_spread
):
    path = tmp_path / "airport_lines.parquet"
    lines_df = spark.range(0, 50_000, 1, files).selectExpr(
        "id line_no", "sha2(string(id), 256) line"
    )
    if files == 1:
        lines_df.toPandas().to_parquet(path)
    else:
        lines_df.write.parquet(str(path))
    result_df = read_table(spark, str(tmp_path), "airport_lines", spread=True)
    assert ("Exchange" in get_physical_plan(result_df)) == is_spread
    assert result_df.count() == 50_000
