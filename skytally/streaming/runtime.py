"""Shared streaming utilities: inbox reads, exactly-once batch writes and backfills."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.schema import TABLE_SCHEMAS
from skytally.session import changed_settings, estimate_task_count
from skytally.sources.files import Location
from skytally.sources.tables import needs_repartition, table_path
from skytally.sources.warehouse import Warehouse

# State grows with the data, so store it in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Source, trigger and state store options for a streaming job."""

    # Trigger interval, such as "1 minute". By default, process the available files and stop.
    interval: str | None = None
    # Limits how much work must be redone after a failure.
    files_per_batch: int = 1000
    # Repartition each batch across all cores, for inboxes with too few files to keep them busy.
    spread: bool = False
    # Cannot change after the job's first run. Defaults to the session's shuffle partitions.
    state_partitions: int | None = None


def read_inbox(
    spark: SparkSession, inbox: str, table: str, options: StreamOptions
) -> DataFrame:
    """Stream the Parquet files arriving in `inbox`, using the declared schema of `table`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    # The default maxFileAge would silently skip files much older than the newest one seen.
    reader = reader.options(
        maxFilesPerTrigger=options.files_per_batch, maxFileAge="36500d"
    )
    rows = reader.parquet(str(inbox))
    return (
        rows.repartition(spark.sparkContext.defaultParallelism)
        if options.spread
        else rows
    )


def checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, name: str, options: StreamOptions
) -> DataStreamWriter:
    """Return a stream writer configured with the job's trigger and checkpoint location."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    checkpoint = f"{warehouse.root}/_checkpoints/{name}"
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint
    )


def _state_settings(spark: SparkSession, options: StreamOptions) -> dict:
    """Return the state settings for starting a stream, preferring session values over defaults."""
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_SETTINGS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = options.state_partitions
    return settings


def maintain_table(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table: str,
    options: StreamOptions,
    write_batch: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Start a stream that passes each micro-batch's updated `aggregates` to `write_batch`.

    Updates contain the full new value for a key rather than a delta, and Spark recomputes the same
    values when it replays a batch after a restart. Upserting them by key is therefore idempotent.
    """
    warehouse.create(table, aggregates.schema)
    writer = checkpointed_writer(aggregates, warehouse, table, options).outputMode(
        "update"
    )
    with changed_settings(warehouse.spark, _state_settings(warehouse.spark, options)):
        return writer.foreachBatch(lambda updates, _: write_batch(updates)).start()


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[..., StreamingQuery],
    spread: bool = False,
) -> Warehouse:
    """Run a streaming job over all of an input table's files, writing to a new warehouse."""
    path = table_path(data_dir, table)
    location = Location(spark, path)
    # The file source requires a directory or a glob, so express a single file as a glob.
    inbox = path if location.is_folder() else f"{path[:-1]}[{path[-1]}]"
    options = StreamOptions(
        spread=spread and needs_repartition(spark, path),
        state_partitions=estimate_task_count(spark, location.size()),
    )
    warehouse = Warehouse.scratch(spark)
    start_query(warehouse, inbox, options).awaitTermination()
    return warehouse
