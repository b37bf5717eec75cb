"""Alerts for monthly passenger totals revised by later deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.measures import total
from skytally.operators.aggregates import aggregate_by
from skytally.operators.joins import join_null_safe
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import stage
from skytally.schema import CARRIER, DELIVERY_DATE, PAID_PASSENGERS, PERIOD_KEYS
from skytally.sources.warehouse import DELETED, Warehouse
from skytally.streaming.runtime import (
    StreamOptions,
    backfill,
    maintain_table,
    read_inbox,
)

TOTALS_TABLE = "delivered_passengers"
ALERTS_TABLE = "revision_alerts"
ALERT_KEYS = (CARRIER, *PERIOD_KEYS)


def _aggregate_first_and_last(totals: DataFrame) -> DataFrame:
    return aggregate_by(
        totals,
        ALERT_KEYS,
        first_delivery=F.min(DELIVERY_DATE),
        last_delivery=F.max(DELIVERY_DATE),
        first_passengers=F.min_by("paid", DELIVERY_DATE),
        last_passengers=F.max_by("paid", DELIVERY_DATE),
    )


def start_revision_alerts(
    warehouse: Warehouse,
    inbox: str,
    options: StreamOptions = StreamOptions(),
    percent: int = 5,
) -> StreamingQuery:
    """Maintain `ALERTS_TABLE` with the carrier-months whose passenger total changed by more than
    `percent` between their first and latest deliveries.

    Every key in a micro-batch is re-evaluated against its totals from all deliveries, so alerts
    caused by a partial delivery or a since-reverted revision are retracted.
    """
    flights = stage(read_inbox(warehouse.spark, inbox, "stats_archive", options))
    totals = aggregate_by(
        flights, [*ALERT_KEYS, DELIVERY_DATE], paid=total(PAID_PASSENGERS)
    )
    warehouse.create(ALERTS_TABLE, _aggregate_first_and_last(totals).schema)
    first_total, last_total = (
        F.col(f"{prefix}_passengers").cast("decimal(20,0)")
        for prefix in ("first", "last")
    )
    is_within_threshold = (
        F.abs(last_total - first_total) * 100 <= F.abs(first_total) * percent
    )

    def process_batch(updates: DataFrame) -> None:
        batch = checkpoint_with_metrics(updates)
        merged_totals = warehouse.merge(
            TOTALS_TABLE, batch.frame, [*ALERT_KEYS, DELIVERY_DATE]
        )
        changed_keys = batch.for_join().select(*ALERT_KEYS)
        affected_totals = join_null_safe(
            merged_totals, changed_keys, ALERT_KEYS, "left_semi"
        )
        alert_changes = _aggregate_first_and_last(affected_totals).withColumn(
            DELETED, is_within_threshold
        )
        warehouse.merge(ALERTS_TABLE, alert_changes, ALERT_KEYS)

    return maintain_table(totals, warehouse, TOTALS_TABLE, options, process_batch)


def run_stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived deliveries and return alerts for monthly totals revised by over 5%."""
    return backfill(spark, data_dir, "stats_archive", start_revision_alerts).table(
        ALERTS_TABLE
    )
