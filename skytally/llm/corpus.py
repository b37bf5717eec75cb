"""Corpus processing helpers: row-wise Arrow UDFs and partitioning into size-bounded blocks."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skytally.llm.arrays import slice_by_bytes, unpack
from skytally.shipping import ship_package

BATCH_BYTES = 3 * 1024 * 1024
BLOCK_BYTES_SETTING = "spark.skytally.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 2 * 1024 * 1024

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead on top of the text, so that a block of empty texts is also bounded.
_ROW_BYTES = 32


def configure_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless already set.

    Spark's default allows batches of up to 64 MB, held in memory by both the JVM and Python.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, BATCH_BYTES // 2)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def draw(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names."""
    nested_df = df.select(F.struct("*").alias("row"), struct.alias("added"))
    return flatten_row_structs(nested_df)


def flatten_row_structs(df: DataFrame) -> DataFrame:
    """Flatten the `row` and `added` structs in that order, preferring `added` on name conflicts."""
    added = {name.lower() for name in df.schema["added"].dataType.names}
    retained = (
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    )
    return df.select(*(F.col("row")[name].alias(name) for name in retained), "added.*")


def with_batch_columns(
    df: DataFrame, text: Column, batch_fn: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Append the columns that `batch_fn` computes from each batch of texts, without a shuffle.

    Batches are sized by bytes rather than row count to bound task memory. Only the text is
    serialised to Python. Existing columns with the same names are replaced.
    """
    configure_session(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(batch_fn(chunk))
            for chunk in slice_by_bytes(texts, BATCH_BYTES)
        )
        chunks = [
            result.select(fields.names).to_struct_array().cast(arrow_type)
            for result in results
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF twice.
    return with_struct_fields(
        df, F.arrow_udf(process_batch, fields).asNondeterministic()(text)
    )


@dataclass(frozen=True)
class Block:
    """A group of documents, sorted by id and packed into one array of UTF-8 bytes."""

    number: int
    doc_ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        """Build a block from one `Blocks` group, independent of input row order."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            table["block"][0].as_py(),
            table["doc_id"].combine_chunks(),
            *unpack(table["text"])
        )

    @property
    def ranks(self) -> np.ndarray:
        """The document ids as sort keys, with nulls last."""
        return pc.fill_null(self.doc_ids, np.iinfo(np.int64).max).to_numpy()

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


@dataclass(frozen=True)
class Blocks:
    """A corpus of `size` bytes, hash-partitioned by id into `count` blocks that fit in task memory.

    Partitioning is deterministic, so a later stage, or a task retried after executor loss, sees
    the same bytes at the same positions.
    """

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Blocks":
        """Estimate the corpus size and assign blocks. Rows with the same id share a block."""
        spark = documents.sparkSession
        configure_session(spark)
        df = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        total_bytes = estimate_corpus_bytes(df)
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
        n_blocks = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / block_bytes)
        )
        block_id = F.pmod(
            F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(n_blocks)
        )
        return cls(df.withColumn("block", block_id), n_blocks, total_bytes)

    def grouped(self) -> GroupedData:
        """Group the rows by block."""
        return self.rows.toDF(*self.rows.columns).groupBy("block")


def estimate_corpus_bytes(documents: DataFrame) -> int:
    """Estimate the in-memory size of the documents in bytes."""
    row_bytes = F.octet_length(text_or_empty()).cast("long") + _ROW_BYTES
    return documents.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0]
