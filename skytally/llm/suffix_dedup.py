"""Exact substring deduplication: use suffix arrays to remove passages found in earlier documents.

Comparing every pair of shards would be quadratic, so the corpus is partitioned by content
instead:

1. Each window of `min_bytes` selects an anchor, a content-defined substring of half its length
   (a minimizer). A window whose anchor is unique in the corpus cannot be a duplicate. The rest are
   routed to a shard by their anchor's first occurrence, so a copied passage stays contiguous and
   is co-located with its original. This step only generates candidates.
2. Each shard builds a suffix array and an LCP array to group identical windows.
3. A passage with many copies is salted across several shards. Each of these emits its distinct
   windows as sorted runs, the runs are merged by binary search, and each shard receives the
   windows for which another shard has an earlier document.

Steps 2 and 3 compare raw bytes, so a hash collision adds work but never changes the result.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm import arrays
from skytally.llm.arrays import (
    lengths_to_bounds,
    is_run_start,
    mix64,
    pack,
    concat_ranges,
    run_bounds,
    unpack,
)
from skytally.llm.census import KeyStats, map_blocks_with_key_stats
from skytally.llm.corpus import Block, Blocks
from skytally.llm.removal import REMOVAL_SCHEMA, remove_spans, with_remaining_text
from skytally.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from skytally.operators.pinning import checkpoint_state

# Anchors that first occur in the same chunk of this many bytes are routed to the same shard.
_HOME_BYTES = 1024
_STRIP_BYTES = 1 << 16
_SHARDS_PER_BLOCK = 2
_WINDOWS_PER_MERGE = 1_000_000

# `place` is a packed position: block number in the upper 32 bits, byte offset in the lower 32.
_PIECE_SCHEMA = "shard long, salted boolean, rank long, place long, content binary"
_RUN_SCHEMA = "merge long, shard long, windows binary, ranks binary, places binary"
_DUPLICATES_SCHEMA = "shard long, places binary"
_SPAN_SCHEMA = "block long, start long, end long"


class _Anchors(NamedTuple):
    """Anchors (minimizers), each with the first and last consecutive window that selected it."""

    keys: np.ndarray
    marks: np.ndarray
    first: np.ndarray
    last: np.ndarray


class _Windows(NamedTuple):
    """A shard's windows in suffix order; `groups` holds the bounds of runs of identical windows."""

    data: np.ndarray
    starts: np.ndarray
    ranks: np.ndarray
    places: np.ndarray
    groups: np.ndarray

    def lowest(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum of `values` for each group of identical windows."""
        return np.minimum.reduceat(values, self.groups[:-1])


def _find_anchors(block: Block, length: int) -> _Anchors:
    anchor_width = (length + 1) // 2
    words = arrays.sliding_uint64(block.data)
    num_candidates = length - anchor_width + 1
    num_windows = max(0, len(block.data) - length + 1)
    minimizers = np.full(len(block.data), -1, np.int32)
    for start in range(0, num_windows, _STRIP_BYTES):
        stop = min(start + _STRIP_BYTES, num_windows) + num_candidates - 1
        hashes = (
            words[start:stop] & arrays.LOW_BYTE_MASKS[min(anchor_width, 8)]
        ) * arrays.GOLDEN_GAMMA
        packed = hashes >> 32 << 32 | np.arange(start, stop, dtype=np.uint64)
        minimizers[start : stop - num_candidates + 1] = arrays.sliding_min(
            packed, num_candidates
        ).astype(np.int32)
    tail_lengths = np.minimum(np.diff(block.bounds), length - 1)
    minimizers[concat_ranges(block.bounds[1:] - tail_lengths, tail_lengths)] = -1

    bounds = run_bounds(is_run_start(minimizers))
    is_valid = minimizers[bounds[:-1]] >= 0
    first = bounds[:-1][is_valid]
    last = bounds[1:][is_valid] - 1
    offsets = minimizers[first].astype(np.int64)
    keys = arrays.hash_spans(block.data, offsets, np.full(len(offsets), anchor_width))
    return _Anchors(keys, block.number << 32 | offsets // _HOME_BYTES, first, last)


def _route_to_shards(
    block: Block,
    anchors: _Anchors,
    census: KeyStats,
    length: int,
    shards: int,
    copies: int,
) -> pa.Table:
    """Extract a block's candidate duplicate segments and assign each to a shard."""
    is_repeated = census.counts > 1
    first = anchors.first[is_repeated]
    last = anchors.last[is_repeated]
    shards_needed = np.ceil(census.counts[is_repeated] / copies)
    salt_buckets = np.exp2(np.ceil(np.log2(shards_needed))).astype(np.uint64)
    salt = mix64(anchors.marks[is_repeated].view(np.uint64)) % salt_buckets
    shard_ids = (mix64(census.marks[is_repeated].view(np.uint64)) + salt) % np.uint64(
        shards
    )
    is_segment_start = is_run_start(shard_ids, salt_buckets > 1, block.rows_at(first))
    is_segment_start[1:] |= first[1:] != last[:-1] + 1
    starts = first[is_segment_start]
    sizes = last[run_bounds(is_segment_start)[1:] - 1] + length - starts
    return pa.table(
        {
            "shard": shard_ids[is_segment_start].astype(np.int64),
            "salted": salt_buckets[is_segment_start] > 1,
            "rank": block.ranks[block.rows_at(starts)],
            "place": block.number << 32 | starts,
            "content": pack(
                block.data[concat_ranges(starts, sizes)], lengths_to_bounds(sizes)
            ),
        }
    )


def _sort_windows(segments: pa.Table, length: int) -> _Windows:
    data, bounds = unpack(segments["content"])
    suffixes = build_suffix_array(data, length)
    group_ids = np.cumsum(build_lcp_array(data, suffixes, length) < length)
    segment_ids = arrays.bounds_to_run_ids(bounds)[suffixes]
    valid_indices = np.flatnonzero(suffixes + length <= bounds[1:][segment_ids])
    starts = suffixes[valid_indices]
    segment_ids = segment_ids[valid_indices]
    ranks = segments["rank"].to_numpy()[segment_ids]
    positions = (segments["place"].to_numpy() - bounds[:-1])[segment_ids] + starts
    return _Windows(
        data,
        starts,
        ranks,
        positions,
        run_bounds(is_run_start(group_ids[valid_indices])),
    )


def _build_sorted_runs(
    segments: pa.Table, length: int, num_partitions: int
) -> pa.Table:
    """Hash-partition a shard's distinct windows into sorted runs for the merge step."""
    windows = _sort_windows(segments, length)
    starts = windows.starts[windows.groups[:-1]]
    hashes = arrays.hash_spans(windows.data, starts, np.full(len(starts), length))
    partition_ids = (hashes % np.uint64(num_partitions)).astype(np.int64)
    order = np.argsort(partition_ids, kind="stable")
    bounds = run_bounds(is_run_start(partition_ids[order]))
    content = sliding_window_view(windows.data, length)[starts[order]]
    return pa.table(
        {
            "merge": partition_ids[order[bounds[:-1]]],
            "shard": pa.repeat(segments["shard"][0], len(bounds) - 1),
            "windows": pack(content.ravel(), bounds * length),
            "ranks": pack(windows.lowest(windows.ranks)[order], bounds),
            "places": pack(windows.lowest(windows.places)[order], bounds),
        }
    )


def _find_cross_shard_duplicates(runs: pa.Table, length: int) -> pa.Table:
    """Return, per run, the positions of windows that another shard has in an earlier document."""
    windows, bounds = unpack(runs["windows"], f"S{length}")
    ranks, positions = (unpack(runs[name], np.int64)[0] for name in ("ranks", "places"))
    merged, min_ranks = merge_runs(
        [(windows[start:end], ranks[start:end]) for start, end in pairwise(bounds)]
    )
    is_duplicate = min_ranks[np.searchsorted(merged, windows)] < ranks
    bounds = lengths_to_bounds(is_duplicate)[bounds]
    duplicates = pa.table(
        {"shard": runs["shard"], "places": pack(positions[is_duplicate], bounds)}
    )
    return duplicates.filter(np.diff(bounds) > 0)


def _find_duplicate_spans(
    segments: pa.Table, cross_shard_duplicates: pa.Table, length: int
) -> pa.Table:
    """Return the spans covered by windows that also occur with a lower rank in any shard."""
    windows = _sort_windows(segments, length)
    dup_positions = pa.array(unpack(cross_shard_duplicates["places"], np.int64)[0])
    group_sizes = np.diff(windows.groups)
    is_cross_shard_dup = pc.is_in(
        windows.lowest(windows.places), dup_positions
    ).to_numpy(zero_copy_only=False)
    is_local_dup = windows.ranks > np.repeat(windows.lowest(windows.ranks), group_sizes)
    positions = np.sort(
        windows.places[is_local_dup | np.repeat(is_cross_shard_dup, group_sizes)]
    )
    bounds = run_bounds(is_run_start(positions - np.arange(len(positions))))
    block_ids, starts = np.divmod(positions[bounds[:-1]], 1 << 32)
    return pa.table(
        {
            "block": block_ids,
            "start": starts,
            "end": starts + np.diff(bounds) - 1 + length,
        }
    )


def _remove_duplicate_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    return remove_spans(
        Block.of(rows), spans["start"].to_numpy(), spans["end"].to_numpy()
    )


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 50, copies_per_shard: int = 256
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a lower id.

    Returns one row per input row: `doc_id`, `n_bytes`, the removed `spans` as UTF-8 byte offsets
    (maximal, end exclusive), the `kept` bytes, `n_removed` and the remaining `text`. Matches never
    cross document boundaries and are computed on the original input. Passages with more than
    `copies_per_shard` copies are salted across several shards, which does not change the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    blocks = Blocks.of(documents)
    num_shards = _SHARDS_PER_BLOCK * blocks.count
    routed_df = map_blocks_with_key_stats(
        blocks,
        partial(_find_anchors, length=min_bytes),
        partial(
            _route_to_shards,
            length=min_bytes,
            shards=num_shards,
            copies=copies_per_shard,
        ),
        _PIECE_SCHEMA,
        bytes_per_key=min_bytes / 4 + 1,
        key_type=np.uint32,
    )
    segments = checkpoint_state(
        routed_df, salted=F.sum(F.when(F.col("salted"), F.length("content")))
    )
    num_merge_partitions = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil((segments.metrics["salted"] or 0) / _WINDOWS_PER_MERGE),
    )
    cross_shard_duplicates_df = (
        segments.frame.filter("salted")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_sorted_runs(shard, min_bytes, num_merge_partitions),
            _RUN_SCHEMA,
        )
        .groupBy("merge")
        .applyInArrow(
            lambda runs: _find_cross_shard_duplicates(runs, min_bytes),
            _DUPLICATES_SCHEMA,
        )
    )
    spans = segments.replaced_by(
        segments.frame.toDF(*segments.frame.columns)
        .groupBy("shard")
        .cogroup(cross_shard_duplicates_df.groupBy("shard"))
        .applyInArrow(
            lambda shard, duplicates: _find_duplicate_spans(
                shard, duplicates, min_bytes
            ),
            _SPAN_SCHEMA,
        )
    )
    deduped_df = (
        blocks.grouped()
        .cogroup(spans.frame.groupBy("block"))
        .applyInArrow(_remove_duplicate_spans, REMOVAL_SCHEMA)
    )
    return with_remaining_text(deduped_df)
