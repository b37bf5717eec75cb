"""Rebuild the staging layer and both marts from the raw table."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_state
from skytally.plans.layers.loading import RAW_TABLE
from skytally.plans.layers.marts import (
    MARKET_MART,
    MART_MEASURES,
    ROUTE_MART,
    market_monthly,
    routes_monthly,
)
from skytally.plans.layers.staging import STAGING_TABLE, stage
from skytally.schema import (
    DEPARTURES,
    MARKET_MART_KEYS,
    PAID_PASSENGERS,
    ROUTE_MART_KEYS,
    TOTAL_DEPARTURES,
    TOTAL_PAID_PASSENGERS,
    YEAR,
)
from skytally.session import run_concurrently
from skytally.sources.tables import read_table
from skytally.sources.warehouse import Warehouse

LAYER_NAMES = (STAGING_TABLE, ROUTE_MART, MARKET_MART)


class Layers(NamedTuple):
    """The staging layer and the two marts of one delivery."""

    flights: DataFrame
    routes: DataFrame
    market: DataFrame

    @classmethod
    def published(cls, warehouse: Warehouse) -> "Layers":
        """Read the layers that `build_layers` last published to the warehouse."""
        return cls(*map(warehouse.table, LAYER_NAMES))

    @classmethod
    def derived(cls, flights: DataFrame) -> "Layers":
        """Derive the layers from staged rows without materializing them."""
        return cls(flights, routes_monthly(flights), market_monthly(flights))

    @classmethod
    def stored(cls, flights: DataFrame) -> "Layers":
        """Build the layers for repeated reads, checkpointing so the staged rows are scanned once.

        Only the columns that the marts and the dashboard need are converted and kept.
        """
        required_columns = dict.fromkeys(
            [*ROUTE_MART_KEYS, *MARKET_MART_KEYS, *MART_MEASURES]
        )
        flights = checkpoint_state(flights.select(*required_columns)).frame
        return cls(
            flights,
            checkpoint_state(routes_monthly(flights)).frame,
            market_monthly(flights),
        )

    def expose(self) -> None:
        """Register all three layers as temporary views, whether or not they are materialized."""
        for name, layer in zip(LAYER_NAMES, self):
            layer.createOrReplaceTempView(name)


def build_layers(
    warehouse: Warehouse,
    source: str | None = None,
    label: str | None = None,
    by_year: bool = False,
) -> Layers:
    """Publish the staging table, then build both marts from it, overwriting all three tables.

    `source` names a raw table in Spark's catalog and defaults to the warehouse's raw table.
    `by_year` partitions the tables by year, which helps once a single year spans many files. Layers
    built with the same `label` are reused, unless the warehouse's raw table has since been replaced.
    """
    label = label and f"{label} {source or warehouse.stamp(RAW_TABLE)}"
    partition_by = [YEAR] if by_year else []

    def publish_mart(name: str, mart: DataFrame) -> DataFrame:
        # Deliveries are ordered by period, but after aggregation every task has rows for every year.
        output_df = mart.hint("rebalance", YEAR) if by_year else mart
        return warehouse.publish(name, output_df, label, partition_by)

    raw_df = warehouse.spark.table(source) if source else warehouse.table(RAW_TABLE)
    flights = warehouse.publish(STAGING_TABLE, stage(raw_df), label, partition_by)
    routes, market = run_concurrently(
        warehouse.spark,
        lambda: publish_mart(ROUTE_MART, routes_monthly(flights)),
        lambda: publish_mart(MARKET_MART, market_monthly(flights)),
    )
    return Layers(flights, routes, market)


def summarize_layers(layers: Layers) -> DataFrame:
    """Return the row count, departures and paid passengers per layer and year."""
    sources = {
        STAGING_TABLE: (layers.flights, DEPARTURES, PAID_PASSENGERS),
        ROUTE_MART: (layers.routes, TOTAL_DEPARTURES, TOTAL_PAID_PASSENGERS),
        MARKET_MART: (layers.market, TOTAL_DEPARTURES, TOTAL_PAID_PASSENGERS),
    }
    layer_dfs = (
        df.select(F.lit(name), YEAR, *measures).toDF(
            "layer", YEAR, DEPARTURES, PAID_PASSENGERS
        )
        for name, (df, *measures) in sources.items()
    )
    return aggregate_by(
        reduce(DataFrame.union, layer_dfs),
        ["layer", YEAR],
        row_count=F.count("*"),
        departures=total(DEPARTURES),
        paid_passengers=total(PAID_PASSENGERS),
    )


def run_build_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the staging layer and both marts, and summarize them by year."""
    read_table(spark, data_dir, "flight_stats", spread=True).createOrReplaceTempView(
        "flight_stats"
    )
    return summarize_layers(
        build_layers(Warehouse.scratch(spark), source="flight_stats")
    )
