"""Incremental refresh of the market mart, rewriting only the monthly partitions that changed."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.fingerprints import DIGEST_COLUMNS, digest_sums, with_row_digest
from skytally.functions.measures import null_to_zero, total
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.marts import build_market_aggregates
from skytally.plans.layers.staging import stage
from skytally.schema import (
    MARKET_MART_KEYS,
    PERIOD_KEYS,
    STAGED_COLUMNS,
    TOTAL_PAID_PASSENGERS,
)
from skytally.session import make_scratch_path, estimate_task_count
from skytally.sources.files import SUPERSEDED_DIR, Location, Scratch
from skytally.sources.tables import (
    empty_table,
    last_two_delivery_dates,
    select_delivery,
    read_table,
)

_STORED_SCHEMA = (
    "natureza string, empresa_sigla string, empresa_nome string, empresa_nacionalidade string, "
    "total_decolagens bigint, total_passageiros_pagos bigint, total_ask double, total_rpk double, "
    + "".join(f"{name} decimal(38,0), " for name in DIGEST_COLUMNS)
    + "ano bigint, mes bigint"
)


def _compute_period_digests(mart: DataFrame, output_col: str) -> DataFrame:
    digests = aggregate_by(mart, PERIOD_KEYS, **digest_sums())
    return digests.select(*PERIOD_KEYS, F.struct(*DIGEST_COLUMNS).alias(output_col))


class PartitionedMarketMart:
    """The market mart as a Parquet table partitioned by year and month.

    Each row stores a digest of its staged source rows, so change detection does not need the
    previous delivery. After an interrupted refresh, the next run finds exactly the partitions that
    still differ. Rebuilt partitions and those missing from the new delivery have their old
    directories moved to `SUPERSEDED_DIR`, which Parquet readers skip.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def read(self) -> DataFrame:
        """Return the mart's current rows without the digest columns."""
        return self._stored().select(*MARKET_MART_KEYS, *build_market_aggregates())

    def refresh(self, flights: DataFrame) -> DataFrame:
        """Refresh the mart from the staged `flights` and return the `action` for each period."""
        hashed = with_row_digest(flights, STAGED_COLUMNS)
        new_mart = checkpoint_with_metrics(
            aggregate_by(
                hashed, MARKET_MART_KEYS, **build_market_aggregates(), **digest_sums()
            )
        )
        action = (
            F.when(F.isnull("old"), "added")
            .when(F.isnull("new"), "dropped")
            .when(F.col("old") != F.col("new"), "rebuilt")
            .otherwise("untouched")
        )
        old = _compute_period_digests(self._stored(), "old")
        new = _compute_period_digests(new_mart.frame, "new")
        actions = checkpoint_with_metrics(
            old.join(new, list(PERIOD_KEYS), "full").select(
                *PERIOD_KEYS, action.alias("action")
            )
        )

        periods_to_write = actions.for_join().filter("action in ('added', 'rebuilt')")
        rows = new_mart.frame.join(periods_to_write, list(PERIOD_KEYS), "left_semi")
        # Range partitioning yields few files per month but can split a large month across tasks.
        rows = rows.repartitionByRange(
            estimate_task_count(self.spark, new_mart.size), *MARKET_MART_KEYS
        )
        self._replace_periods(actions.frame.filter("action != 'untouched'"), rows)
        return actions.frame

    def _replace_periods(self, periods: DataFrame, rows: DataFrame) -> None:
        """Write all `rows` to a temp directory, then swap the partitions; empty ones are dropped."""
        superseded_path = f"{self.folder}/{SUPERSEDED_DIR}/{uuid.uuid4().hex}"
        with Scratch(
            self.spark, "draft", beside=Location(self.spark, self.folder)
        ) as temp_dir:
            rows.write.parquet(temp_dir.path, partitionBy=list(PERIOD_KEYS))
            for period in periods.collect():
                partition = "/".join(
                    f"{column}={period[column]}" for column in PERIOD_KEYS
                )
                Location(self.spark, f"{self.folder}/{partition}").move_to(
                    f"{superseded_path}/{partition}"
                )
                Location(self.spark, f"{temp_dir.path}/{partition}").move_to(
                    f"{self.folder}/{partition}"
                )

    def describe(self, actions: DataFrame) -> DataFrame:
        """Add the mart's current row count and paid passenger total to each period."""
        period_stats = aggregate_by(
            self.read(),
            PERIOD_KEYS,
            rows=F.count("*"),
            paid=total(TOTAL_PAID_PASSENGERS),
        )
        return actions.join(period_stats, list(PERIOD_KEYS), "left").select(
            *actions.columns,
            null_to_zero("rows").alias("mart_rows"),
            null_to_zero("paid").alias("paid_passengers"),
        )

    def _stored(self) -> DataFrame:
        if not Location(self.spark, self.folder).exists():
            return empty_table(self.spark, StructType.fromDDL(_STORED_SCHEMA))
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.folder)


def run_changed_period_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored market mart from the latest delivery, rewriting only changed months."""
    archive = read_table(spark, data_dir, "stats_archive")
    previous, latest = (
        stage(select_delivery(archive, day)) for day in last_two_delivery_dates(archive)
    )
    mart = PartitionedMarketMart(spark, make_scratch_path(spark, "market-by-period"))
    mart.refresh(previous)
    return mart.describe(mart.refresh(latest))
