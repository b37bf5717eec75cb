"""Streaming ingestion of deliveries into staged lines and a deduplicated archive of raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytally.operators.aggregates import aggregate_by
from skytally.plans.layers.loading import DELIVERY_CSV_DIALECT
from skytally.plans.layers.staging import convert_raw_columns
from skytally.plans.quality.deliveries import LINE_KINDS, classify_line
from skytally.schema import DELIVERY_DATE, RAW_COLUMNS, STAGED_COLUMNS, TABLE_SCHEMAS
from skytally.sources.tables import empty_table
from skytally.sources.warehouse import Warehouse
from skytally.streaming.runtime import (
    StreamOptions,
    backfill,
    maintain_table,
    read_inbox,
    checkpointed_writer,
)

LINES_TABLE = "delivered_lines"
DISTINCT_ROWS_TABLE = "distinct_rows"


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into `kind` and the staged columns, keeping raw text only for unusable lines."""
    rows = DELIVERY_CSV_DIALECT.split(lines, RAW_COLUMNS)
    rows = rows.withColumn("kind", F.lit(list(LINE_KINDS))[classify_line()]).drop(
        "well_formed"
    )
    return convert_raw_columns(
        rows.withColumn("line", F.expr("if(kind = 'usable', null, line)"))
    )


def start_staging(
    warehouse: Warehouse, inbox: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that appends each incoming line to staging or quarantine exactly once.

    Both are partitions of one file sink, so each line is parsed once and each batch is committed
    to both atomically. Read them with `read_staged_lines` and `read_quarantined_lines`.
    """
    lines = _classify_lines(
        read_inbox(warehouse.spark, inbox, "delivery_lines", options)
    )
    writer = checkpointed_writer(lines, warehouse, LINES_TABLE, options).partitionBy(
        "kind", DELIVERY_DATE
    )
    return writer.format("parquet").start(f"{warehouse.root}/{LINES_TABLE}")


def _read_stored_lines(warehouse: Warehouse) -> DataFrame:
    empty_df = empty_table(
        warehouse.spark, StructType.fromDDL(TABLE_SCHEMAS["delivery_lines"])
    )
    schema = _classify_lines(empty_df).schema
    return warehouse.spark.read.schema(schema).parquet(
        f"{warehouse.root}/{LINES_TABLE}"
    )


def read_staged_lines(warehouse: Warehouse) -> DataFrame:
    """Read all rows staged so far, with their line numbers and delivery dates."""
    usable_df = _read_stored_lines(warehouse).filter("kind = 'usable'")
    return usable_df.selectExpr("line_no", DELIVERY_DATE, *STAGED_COLUMNS)


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined lines with their rejection reasons."""
    quarantined_df = _read_stored_lines(warehouse).filter("kind != 'usable'")
    return quarantined_df.selectExpr("line_no", DELIVERY_DATE, "line", "kind as reason")


def distinct_rows(archive: DataFrame) -> DataFrame:
    """Deduplicate raw rows, recording when and how often each was delivered.

    The state for a row holds one date per delivery, regardless of how many duplicates arrive.
    """
    return aggregate_by(
        archive,
        RAW_COLUMNS,
        first_delivery=F.min(DELIVERY_DATE),
        last_delivery=F.max(DELIVERY_DATE),
        deliveries=F.cardinality(F.collect_set(DELIVERY_DATE)).cast("long"),
        copies=F.count("*"),
    )


def start_distinct_rows(
    warehouse: Warehouse, inbox: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that upserts deduplicated raw rows into `DISTINCT_ROWS_TABLE`."""
    rows = distinct_rows(read_inbox(warehouse.spark, inbox, "stats_archive", options))

    def upsert_batch(updates: DataFrame) -> None:
        warehouse.merge(DISTINCT_ROWS_TABLE, updates, RAW_COLUMNS)

    return maintain_table(rows, warehouse, DISTINCT_ROWS_TABLE, options, upsert_batch)


def run_stream_staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and store delivered lines as a stream, quarantining invalid lines."""
    return read_staged_lines(
        backfill(spark, data_dir, "delivery_lines", start_staging, spread=True)
    )


def run_stream_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated archive of raw rows from a stream of deliveries."""
    warehouse = backfill(spark, data_dir, "stats_archive", start_distinct_rows)
    return warehouse.table(DISTINCT_ROWS_TABLE)
