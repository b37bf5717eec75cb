"""Remove byte spans from documents, the final step of both passage deduplication methods."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    lengths_to_bounds,
    is_run_start,
    to_struct_lists,
    pack,
    run_bounds,
)
from skytally.llm.corpus import Block

REMOVAL_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def merge_spans(
    block: Block, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each document; return them sorted by offset."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = is_run_start(block.rows_at(starts))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[run_bounds(is_new_span)[1:] - 1]


def remove_spans(block: Block, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Return the block's documents with the given block-relative byte spans removed."""
    starts, ends = merge_spans(block, starts, ends)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_bounds = np.searchsorted(starts, block.bounds)
    doc_starts = block.bounds[block.rows_at(starts)]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "spans": to_struct_lists(
                span_bounds, start=starts - doc_starts, end=ends - doc_starts
            ),
            "kept": pack(
                block.data[keep_mask],
                block.bounds - lengths_to_bounds(ends - starts)[span_bounds],
            ),
        }
    )


def with_remaining_text(deduplicated: DataFrame) -> DataFrame:
    """Add `n_removed` and decode `kept` as `text`, replacing split UTF-8 characters with U+FFFD."""
    return deduplicated.withColumns(
        {
            "n_removed": F.col("n_bytes") - F.octet_length("kept"),
            "text": F.make_valid_utf8(F.col("kept").cast("string")),
        }
    )
