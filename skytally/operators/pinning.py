"""Materialize a DataFrame to durable storage and measure its size in the same pass.

Every explicit broadcast in the library, and every window over a group that grows with the data,
checks the size measured here and falls back to another plan if the DataFrame is too large.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from skytally.session import changed_settings, shared_folder
from skytally.sources.files import Scratch

SMALL_FRAME_SETTING = "spark.skytally.smallFrameBytes"
DEFAULT_SMALL_FRAME_BYTES = 32 * 1024 * 1024

# Without this, shuffle files stay on the executors until the JVM garbage-collects their plan.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Pinned:
    """A materialized DataFrame of `size` bytes. It is `small` if it fits in a single task."""

    frame: DataFrame
    rows: int
    size: int
    small: bool
    metrics: dict
    folder: Scratch | None = None

    def for_join(self) -> DataFrame:
        """Return the DataFrame as a join's lookup side: broadcast if small, otherwise sort-merge.

        The measured size overrides Spark's estimate either way. In the sort-merge case the
        DataFrame is a plain scan, which adaptive query execution requires in order to split a
        skewed key on the other side across tasks.
        """
        return F.broadcast(self.frame) if self.small else self.frame.hint("merge")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Pinned":
        """Apply `func`, which must not add rows, so the measured size stays a reasonable bound."""
        return replace(self, frame=func(self.frame))

    def release(self) -> None:
        """Delete the scratch table written by `checkpoint_state`. Call only after its last read."""
        if self.folder:
            self.folder.remove()

    def replaced_by(self, next_state: DataFrame, **metrics: Column) -> "Pinned":
        """Checkpoint a loop's next state, which may depend on this one, then release this one."""
        checkpointed = checkpoint_state(next_state, **metrics)
        self.release()
        return checkpointed


def _byte_size_sql(column_sql: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({column_sql}), 0)"
        case StructType(fields=fields):
            return " + ".join(
                _byte_size_sql(f"{column_sql}.`{f.name}`", f.dataType) for f in fields
            )
        case ArrayType(elementType=element_type):
            merge_sql = (
                f"(bytes, item) -> bytes + {_byte_size_sql('item', element_type)}"
            )
            return f"8L + coalesce(aggregate({column_sql}, 0L, {merge_sql}), 0)"
        case MapType(keyType=key_type, valueType=value_type):
            arrays = {
                f"map_keys({column_sql})": key_type,
                f"map_values({column_sql})": value_type,
            }
            return " + ".join(
                _byte_size_sql(array_sql, ArrayType(element_type))
                for array_sql, element_type in arrays.items()
            )
    return "8L"


def _materialize_with_metrics(
    frame: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> Pinned:
    row_bytes_sql = " + ".join(
        _byte_size_sql(f"`{f.name}`", f.dataType) for f in frame.schema
    )
    observation = Observation()
    observed = frame.observe(
        observation,
        F.expr("count(*) as _rows"),
        F.expr(f"coalesce(sum({row_bytes_sql}), 0) as _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized = materialize(observed)
    metric_values = observation.get
    size_threshold = int(
        frame.sparkSession.conf.get(SMALL_FRAME_SETTING, str(DEFAULT_SMALL_FRAME_BYTES))
    )
    row_count = metric_values.pop("_rows")
    size_bytes = metric_values.pop("_bytes")
    return Pinned(
        materialized, row_count, size_bytes, size_bytes < size_threshold, metric_values
    )


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> Pinned:
    """Checkpoint `frame` to the shared folder and compute aggregate `metrics` in the same pass.

    The result has no lineage and survives executor loss.
    """
    shared_folder(frame.sparkSession)
    return _materialize_with_metrics(frame, lambda df: df.checkpoint(), metrics)


def checkpoint_state(frame: DataFrame, **metrics: Column) -> Pinned:
    """Like `checkpoint_with_metrics`, but for state passed between iterations or job phases.

    A Spark checkpoint inherits its plan's size estimate, which every join multiplies, so after
    several iterations the planner is slowed by numbers with millions of digits. A Parquet table
    resets the estimate, is compressed, and can be released. Upstream shuffle files are deleted
    immediately.
    """
    spark = frame.sparkSession
    folder = Scratch(spark, "state")

    def write_and_reload(df: DataFrame) -> DataFrame:
        with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(folder.path, compression="zstd")
        return spark.read.schema(df.schema).parquet(folder.path)

    return replace(
        _materialize_with_metrics(frame, write_and_reload, metrics), folder=folder
    )
