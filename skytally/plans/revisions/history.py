"""SCD Type 2 history of each carrier's monthly totals, for point-in-time queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.operators.aggregates import first_per_key, aggregate_by
from skytally.plans.layers.marts import build_sum_aggregates
from skytally.plans.layers.staging import stage
from skytally.schema import (
    CARRIER,
    DELIVERY_DATE,
    DEPARTURES,
    FLIGHT_NATURE,
    PAID_PASSENGERS,
    PERIOD_KEYS,
    TOTAL_DEPARTURES,
    TOTAL_PAID_PASSENGERS,
)
from skytally.sources.tables import (
    date_array_literal,
    delivery_dates,
    next_delivery_date,
    read_table,
)
from skytally.sources.warehouse import Warehouse

HISTORY_TABLE = "market_revision_history"
HISTORY_KEYS = (*PERIOD_KEYS, FLIGHT_NATURE, CARRIER)
_TOTAL_COLUMNS = (TOTAL_DEPARTURES, TOTAL_PAID_PASSENGERS)


def _build_delivery_intervals(archive: DataFrame, dates: list[date]) -> DataFrame:
    """Aggregate totals per key and delivery, each valid until the next delivery date."""
    flights = stage(archive.filter(F.col(DELIVERY_DATE).isin(dates)))
    totals = aggregate_by(
        flights,
        [DELIVERY_DATE, *HISTORY_KEYS],
        **build_sum_aggregates(DEPARTURES, PAID_PASSENGERS),
    )
    return totals.select(
        *HISTORY_KEYS,
        *_TOTAL_COLUMNS,
        F.col(DELIVERY_DATE).alias("valid_from"),
        next_delivery_date(date_array_literal(dates)).alias("valid_to"),
        F.expr("cast(null as struct<version: bigint, valid_to: date>) as stored"),
    )


def _get_latest_stored_intervals(history: DataFrame, first_new_date: date) -> DataFrame:
    """Return the latest stored version per key, closing open intervals at `first_new_date`."""
    return first_per_key(history, HISTORY_KEYS, -F.col("version")).select(
        *HISTORY_KEYS,
        *_TOTAL_COLUMNS,
        "valid_from",
        F.coalesce("valid_to", F.lit(first_new_date)).alias("valid_to"),
        F.struct("version", "valid_to").alias("stored"),
    )


def _compute_changed_versions(intervals: DataFrame) -> DataFrame:
    """Merge adjacent intervals with equal totals into versions; return the new or changed ones."""
    key_window = Window.partitionBy(*HISTORY_KEYS).orderBy("valid_from")
    previous = F.lag(
        F.struct(F.col("valid_to").alias("valid_from"), *_TOTAL_COLUMNS)
    ).over(key_window)
    is_new_version = ~previous.eqNullSafe(F.struct("valid_from", *_TOTAL_COLUMNS))
    increments = intervals.withColumn(
        "step", F.coalesce("stored.version", is_new_version.cast("long"))
    )
    versions = aggregate_by(
        increments.withColumn("version", F.sum("step").over(key_window)),
        [*HISTORY_KEYS, "version", *_TOTAL_COLUMNS],
        valid_from=F.min("valid_from"),
        valid_to=F.max_by("valid_to", "valid_from"),
        was_stored=F.count("stored") > 0,
        stored_to=F.max("stored.valid_to"),
    )
    changed = versions.filter("not (was_stored and valid_to <=> stored_to)")
    return changed.select(
        *HISTORY_KEYS, "valid_from", "valid_to", "version", *_TOTAL_COLUMNS
    )


def upsert_history(
    warehouse: Warehouse, archive: DataFrame, dates: list[date]
) -> DataFrame:
    """Upsert the archived deliveries for `dates` into the history table and return the table.

    All deliveries are processed in a single pass, and only newly opened or closed versions are
    written. Deliveries that were already applied are skipped, so reruns and backfills are
    idempotent. A new delivery older than the last applied one raises `ValueError`: it would
    renumber published versions, so it requires a backfill into a new table.
    """
    applied_dates = (warehouse.label(HISTORY_TABLE) or "").split()
    dates = sorted({day for day in dates if day.isoformat() not in applied_dates})
    if applied_dates and not dates:
        return warehouse.table(HISTORY_TABLE)
    if applied_dates and dates[0].isoformat() < applied_dates[-1]:
        raise ValueError(
            f"The delivery of {dates[0]} is older than that of {applied_dates[-1]}."
        )
    intervals = _build_delivery_intervals(archive, dates)
    if applied_dates:
        intervals = intervals.union(
            _get_latest_stored_intervals(warehouse.table(HISTORY_TABLE), dates[0])
        )
    label = " ".join([*applied_dates, *map(date.isoformat, dates)]) or None
    merge_keys = [*HISTORY_KEYS, "version"]
    return warehouse.merge(
        HISTORY_TABLE, _compute_changed_versions(intervals), merge_keys, label
    )


def get_snapshot_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the totals that the dashboard showed on `as_of_date`."""
    is_effective = (F.col("valid_from") <= as_of_date) & (
        F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    )
    return history.filter(is_effective).select(*HISTORY_KEYS, *_TOTAL_COLUMNS)


def run_market_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full version history of each carrier's monthly totals."""
    archive = read_table(spark, data_dir, "stats_archive")
    dates = delivery_dates(archive)
    warehouse = Warehouse.scratch(spark)
    upsert_history(warehouse, archive, dates[:-1])
    return upsert_history(warehouse, archive, dates)
