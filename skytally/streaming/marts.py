"""Streaming jobs that incrementally update the route and market marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.marts import (
    load_factor,
    market_monthly,
    build_route_aggregates,
)
from skytally.plans.layers.staging import convert_raw_columns, stage
from skytally.plans.scope import has_route
from skytally.schema import (
    CARRIER,
    CARRIER_COUNT,
    DELIVERY_DATE,
    ENDPOINT_COLUMNS,
    MARKET_MART_KEYS,
    FLIGHT_NATURE,
    PERIOD_KEYS,
    ROUTE_MART_KEYS,
)
from skytally.sources.warehouse import Warehouse
from skytally.streaming.runtime import (
    StreamOptions,
    backfill,
    maintain_table,
    read_inbox,
)

LIVE_ROUTES_TABLE = "live_routes_monthly"
LATEST_MARKET_TABLE = "latest_market_monthly"

_ROUTE_STRING_COLUMNS = (FLIGHT_NATURE, *ENDPOINT_COLUMNS)
_PACKED_KEYS = (*PERIOD_KEYS, "_is_utf8", "_json")


def _pack_route_keys(flights: DataFrame) -> DataFrame:
    """Pack the route's string columns into one JSON array, keeping null and empty distinct.

    Separate string columns would each add an offset and padding to every shuffled and stored row.
    JSON cannot represent invalid UTF-8, so rows that contain it have their strings hex-encoded.
    """
    flagged_df = flights.withColumn(
        "_is_utf8", F.is_valid_utf8(F.concat_ws(" ", *_ROUTE_STRING_COLUMNS))
    )
    hex_values = F.array(*map(F.hex, _ROUTE_STRING_COLUMNS))
    values = F.when(F.col("_is_utf8"), F.array(*_ROUTE_STRING_COLUMNS)).otherwise(
        hex_values
    )
    return flagged_df.withColumn("_json", F.to_json(values)).drop(
        *_ROUTE_STRING_COLUMNS
    )


def _unpack_route_keys(routes: DataFrame) -> DataFrame:
    """Unpack `_PACKED_KEYS` into the mart's key columns, followed by the measures."""

    def decode(value: Column) -> Column:
        return F.when(F.col("_is_utf8"), value).otherwise(F.unhex(value).cast("string"))

    parsed_df = routes.withColumn("_texts", F.from_json("_json", "array<string>"))
    key_columns = (
        decode(F.col("_texts")[i]).alias(name)
        for i, name in enumerate(_ROUTE_STRING_COLUMNS)
    )
    return parsed_df.select(
        *PERIOD_KEYS, *key_columns, *routes.drop(*_PACKED_KEYS).columns
    )


def start_route_mart(
    warehouse: Warehouse, inbox: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `LIVE_ROUTES_TABLE` as the route mart over all raw rows received so far.

    Streaming aggregations do not support distinct counts, and a set of carriers would grow without
    bound in one state row. Instead, carriers are deduplicated per route-month and then counted.
    There is no watermark, because rows for any month can arrive at any time.
    """
    flights = stage(read_inbox(warehouse.spark, inbox, "flight_stats", options)).filter(
        has_route()
    )
    packed_df = _pack_route_keys(flights)
    distinct_carriers = (
        packed_df.select(*_PACKED_KEYS, CARRIER).dropna(subset=CARRIER).dropDuplicates()
    )
    totals = aggregate_by(
        packed_df.drop(CARRIER).unionByName(
            distinct_carriers, allowMissingColumns=True
        ),
        _PACKED_KEYS,
        **{CARRIER_COUNT: F.count(CARRIER), **build_route_aggregates()},
    )
    routes = _unpack_route_keys(totals).withColumn("load_factor", load_factor())

    def upsert_batch(updates: DataFrame) -> None:
        warehouse.merge(LIVE_ROUTES_TABLE, updates, ROUTE_MART_KEYS)

    return maintain_table(routes, warehouse, LIVE_ROUTES_TABLE, options, upsert_batch)


def start_latest_market(
    warehouse: Warehouse, inbox: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `LATEST_MARKET_TABLE` as the market mart for the latest delivery received.

    The delivery date is the stream's event time, so the watermark drops the rows and the state of
    superseded deliveries. The table is labelled with the date of the delivery it contains.
    """
    # Drop rows with a null period last, because they still signal the start of a new delivery.
    rows = convert_raw_columns(
        read_inbox(warehouse.spark, inbox, "stats_archive", options)
    )
    # Map each day to one second, offset so that no date precedes the initial watermark (1970).
    event_time = F.timestamp_seconds(F.unix_date(DELIVERY_DATE) + 2**32)
    rows = rows.withColumn("_delivered", event_time).withWatermark(
        "_delivered", "500 milliseconds"
    )
    market = market_monthly(rows, ["_delivered", DELIVERY_DATE])
    market = market.select(
        *market.drop("_delivered", DELIVERY_DATE).columns, DELIVERY_DATE
    )

    def write_batch(updates: DataFrame) -> None:
        batch = checkpoint_with_metrics(
            updates, newest=F.max(DELIVERY_DATE).cast("string")
        )
        latest_date = batch.metrics["newest"]
        published_date = warehouse.label(LATEST_MARKET_TABLE)
        latest_df = batch.frame.filter(F.col(DELIVERY_DATE) == latest_date).dropna(
            subset=list(PERIOD_KEYS)
        )
        if latest_date is None or (published_date and latest_date < published_date):
            return
        if latest_date == published_date:
            warehouse.merge(LATEST_MARKET_TABLE, latest_df, MARKET_MART_KEYS)
        else:
            warehouse.publish(LATEST_MARKET_TABLE, latest_df, label=latest_date)

    return maintain_table(market, warehouse, LATEST_MARKET_TABLE, options, write_batch)


def run_stream_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route mart from a stream, with exact carrier counts and ratios."""
    return backfill(spark, data_dir, "flight_stats", start_route_mart).table(
        LIVE_ROUTES_TABLE
    )


def run_stream_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market mart from the latest delivery in a stream of full-history snapshots."""
    warehouse = backfill(spark, data_dir, "stats_archive", start_latest_market)
    return warehouse.table(LATEST_MARKET_TABLE)
