"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends at each local minimum. Boundaries
depend only on nearby bytes, so they resynchronize right after an insertion or deletion, and a
passage produces the same chunks at any position. Unlike a bitmask test on the hash, this needs no
skipping to enforce a minimum size and rarely produces long chunks.

In a large corpus, nearly every chunk of a few words has occurred somewhere before. Each chunk is
therefore hashed as part of a run of adjacent chunks, and counts as a duplicate only if a single
earlier document contains the whole run.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from skytally.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    is_run_start,
    mix64,
    concat_ranges,
    sliding_min,
)
from skytally.llm.census import KeyStats, map_blocks_with_key_stats
from skytally.llm.corpus import Block, Blocks
from skytally.llm.removal import REMOVAL_SCHEMA, remove_spans, with_remaining_text

GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)

# A byte has been shifted out of a 16-bit hash after this many steps.
_GEAR_WINDOW = 16
# Well below 2, because the run starting at one chunk is usually also the run ending at another.
_RUNS_PER_CHUNK = 1.25


class _ChunkRuns(NamedTuple):
    """Digests (`keys`), document ids (`marks`) and byte spans of runs of consecutive chunks."""

    keys: np.ndarray
    marks: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << 1) + GEAR[byte]` after each byte."""
    hashes, current_width = GEAR[data], 1
    while current_width < _GEAR_WINDOW:
        hashes[current_width:] += hashes[:-current_width] << current_width
        current_width *= 2
    return hashes


def chunk_bounds(block: Block, average_bytes: int, max_bytes: int) -> np.ndarray:
    """Return the block's chunk boundaries. Chunks never span documents or split a character."""
    hashes = gear_hashes(block.data)
    radius = average_bytes // 2
    window_min = sliding_min(hashes, radius)
    centre = hashes[radius:-radius]
    left_min = window_min[: -radius - 1]
    right_min = window_min[radius + 1 :]
    cuts = np.flatnonzero((centre < left_min) & (centre <= right_min)) + radius + 1
    row_indices = block.rows_at(cuts)
    has_left_context = cuts - radius - _GEAR_WINDOW >= block.bounds[row_indices]
    cuts = cuts[has_left_context & (cuts + radius <= block.bounds[row_indices + 1])]

    # Text with a short period has no strict local minimum. Forcing cuts at its lowest hashes keeps
    # them aligned with the period.
    natural_bounds = np.sort(np.concatenate([cuts, block.bounds]))
    stride = max_bytes - radius
    forced_counts = np.maximum(np.diff(natural_bounds) - radius, 0) // stride
    window_ends = np.repeat(
        natural_bounds[:-1], forced_counts
    ) + stride * concat_ranges(1, forced_counts)
    forced_cuts = window_ends - hashes[
        window_ends[:, None] - 1 - np.arange(radius)
    ].argmin(axis=1)
    cuts = np.concatenate([cuts, forced_cuts])
    for _ in range(3):
        cuts -= block.data[cuts] & 0xC0 == 0x80
    bounds = np.sort(np.concatenate([cuts, block.bounds]))
    return bounds[is_run_start(bounds)]


def _find_chunk_runs(
    block: Block, average_bytes: int, max_bytes: int, min_bytes: int
) -> _ChunkRuns:
    """Find the shortest runs of at least `min_bytes` that start or end at each chunk.

    A shorter text forms a single run. Any longer run is fully covered by the runs it contains.
    """
    bounds = chunk_bounds(block, average_bytes, max_bytes)
    content = block.data.tobytes()
    row_indices = block.rows_at(bounds[:-1])
    chunk_indices = np.arange(len(bounds) - 1)
    min_lengths = np.minimum(max(min_bytes, 1), np.diff(block.bounds)[row_indices])
    min_ends = bounds[:-1] + min_lengths
    max_starts = bounds[1:] - min_lengths
    forward_runs = chunk_indices << 32 | np.searchsorted(bounds, min_ends)
    backward_runs = (np.searchsorted(bounds, max_starts, "right") - 1) << 32 | (
        chunk_indices + 1
    )
    valid_runs = [
        forward_runs[min_ends <= block.bounds[row_indices + 1]],
        backward_runs[max_starts >= block.bounds[row_indices]],
    ]
    runs, _ = distinct(np.concatenate(valid_runs))
    starts = bounds[runs >> 32]
    ends = bounds[runs & 0xFFFFFFFF]
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return _ChunkRuns(
        np.array(digests, np.uint64), block.ranks[block.rows_at(starts)], starts, ends
    )


def _remove_duplicate_runs(
    block: Block, runs: _ChunkRuns, census: KeyStats
) -> pa.Table:
    is_duplicate = census.marks < runs.marks
    return remove_spans(block, runs.starts[is_duplicate], runs.ends[is_duplicate])


def remove_repeated_chunks(
    documents: DataFrame,
    average_bytes: int = 32,
    max_bytes: int = 128,
    min_run_bytes: int = 100,
) -> DataFrame:
    """Deduplicate chunks, keeping them only in the lowest-id document that contains them.

    Consecutive chunks are removed if an earlier document contains them in the same order and they
    total at least `min_run_bytes` or make up the whole of both texts. This preserves common
    phrases. With 0, each chunk is checked independently. Chunks are compared by 64-bit XXH3
    digests. The edges of a duplicate passage share chunks with the surrounding text and are kept.

    Returns one row per input row: `doc_id`, `n_bytes`, the removed `spans` of UTF-8 bytes
    (maximal, end exclusive), the `kept` bytes, `n_removed` and the remaining `text`. Null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and null ids
    sort last. Other columns are ignored.
    """
    if not 8 <= average_bytes <= max_bytes:
        raise ValueError("average_bytes must lie between 8 and max_bytes.")
    deduplicated_df = map_blocks_with_key_stats(
        Blocks.of(documents),
        partial(
            _find_chunk_runs,
            average_bytes=average_bytes,
            max_bytes=max_bytes,
            min_bytes=min_run_bytes,
        ),
        _remove_duplicate_runs,
        REMOVAL_SCHEMA,
        bytes_per_key=average_bytes / _RUNS_PER_CHUNK,
    )
    return with_remaining_text(deduplicated_df)
