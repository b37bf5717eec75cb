"""Merge a new delivery into the stored route mart with inserts, updates and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.joins import join_null_safe
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.marts import ROUTE_MART, routes_monthly
from skytally.plans.layers.staging import stage
from skytally.schema import ROUTE_MART_KEYS
from skytally.sources.tables import last_two_delivery_dates, select_delivery, read_table
from skytally.sources.warehouse import DELETED, Warehouse

# Floating-point sums vary slightly with summation order; that should not count as a revision.
RELATIVE_TOLERANCE = 1e-9


def _is_unchanged(measure_types: dict[str, str]) -> Column:
    def build_equality_sql(name: str, sql_type: str) -> str:
        old, new = f"old.{name}", f"new.{name}"
        if sql_type != "double":
            return f"{old} <=> {new}"
        relative_diff = (
            f"try_divide(abs({old} - {new}), greatest(abs({old}), abs({new})))"
        )
        return f"({old} <=> {new} or ({relative_diff} <= {RELATIVE_TOLERANCE}) is true)"

    return F.expr(
        " and ".join(build_equality_sql(*measure) for measure in measure_types.items())
    )


def merge_route_mart(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Synchronize the stored route mart with `source`, writing only the rows that differ.

    Returns every key from either side with its `action` and its stored measures (the last stored
    values for deleted rows). The merge is atomic and idempotent.
    """
    target = (
        warehouse.table(ROUTE_MART) if warehouse.exists(ROUTE_MART) else source.limit(0)
    )
    measure_types = {
        name: sql_type
        for name, sql_type in source.dtypes
        if name not in ROUTE_MART_KEYS
    }
    old = target.select(*ROUTE_MART_KEYS, F.struct(*measure_types).alias("old"))
    new = source.select(*ROUTE_MART_KEYS, F.struct(*measure_types).alias("new"))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(_is_unchanged(measure_types), "kept")
        .otherwise("updated")
    )
    report = checkpoint_with_metrics(
        join_null_safe(old, new, ROUTE_MART_KEYS, "full")
        .withColumn("action", action)
        .withColumn("shown", F.expr("if(action in ('deleted', 'kept'), old, new)"))
        .select(*ROUTE_MART_KEYS, "shown.*", "action")
    ).frame
    changes = report.filter("action != 'kept'").withColumn(
        DELETED, F.col("action") == "deleted"
    )
    warehouse.merge(ROUTE_MART, changes.drop("action"), ROUTE_MART_KEYS)
    return report


def run_routes_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest delivery into the previous route mart and report each row's action."""
    archive = read_table(spark, data_dir, "stats_archive")
    marts = (
        routes_monthly(stage(select_delivery(archive, day)))
        for day in last_two_delivery_dates(archive)
    )
    previous, latest = marts
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(ROUTE_MART, previous)
    return merge_route_mart(warehouse, latest)
