"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted runs."""

import numpy as np

from skytally.llm.arrays import sliding_uint64, is_run_start

_LANE = 128


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Packing each key and index into one integer, when they fit, is several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    Uses Larsson-Sadakane prefix doubling ("Faster suffix sorting", 2007). Suffixes with equal
    prefixes form a group. Each pass sorts only the groups that still have ties, keyed by the group
    of the suffix `sorted_depth` bytes ahead, which doubles the sorted depth.
    """
    size, sorted_depth = len(data), 4
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(sorted_depth, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys = keys << 9 | symbols[offset : offset + size]
    keys, suffixes = _sort_with_indices(keys, 9 * sorted_depth)

    group_ids = np.zeros(size + 1, np.int64)
    group_bits = size.bit_length()
    indices = np.arange(size)
    active_suffixes = suffixes
    while len(indices) and sorted_depth < depth:
        is_group_start = is_run_start(keys)
        group_ids[active_suffixes] = np.maximum.accumulate(indices * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        active_suffixes = active_suffixes[unsorted]
        keys = (
            group_ids[active_suffixes] << group_bits
            | group_ids[np.minimum(active_suffixes + sorted_depth, size)]
        )
        keys, order = _sort_with_indices(keys, 2 * group_bits)
        suffixes[indices] = active_suffixes = active_suffixes[order]
        sorted_depth *= 2
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the array, capped at `depth` bytes.

    Kasai's algorithm (Kasai et al., 2001) visits suffixes in text order, where the LCP decreases
    by at most one per step. This version is vectorized across chunks (lanes) of the text and
    compares eight bytes at a time.
    """
    size, words = len(data), sliding_uint64(data)
    predecessors = np.full(size + _LANE, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    lane_starts = np.arange(0, size, _LANE)
    lengths = np.empty((_LANE, len(lane_starts)), np.int32)
    lcp = np.zeros(len(lane_starts), np.int64)
    last_pred_starts = np.full(len(lane_starts), size)
    for step in range(_LANE):
        starts = np.minimum(lane_starts + step, size)
        pred_starts = predecessors[starts]
        # Suffixes tied at full depth are unordered, so Kasai's lower bound then only holds if both
        # suffixes of the previous pair advanced by one byte.
        lcp = np.maximum(lcp - 1, 0) * (
            (lcp < depth) | (pred_starts == last_pred_starts + 1)
        )
        max_lcp = np.minimum(depth, size - np.maximum(starts, pred_starts))
        active_lanes = np.flatnonzero(lcp < max_lcp)
        while len(active_lanes):
            active_lcp = lcp[active_lanes]
            diff_bits = (
                words[starts[active_lanes] + active_lcp]
                ^ words[pred_starts[active_lanes] + active_lcp]
            )
            matched_bytes = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            lcp[active_lanes] = active_lcp = active_lcp + matched_bytes
            active_lanes = active_lanes[
                (matched_bytes == 8) & (active_lcp < max_lcp[active_lanes])
            ]
        lengths[step] = lcp = np.minimum(lcp, max_lcp)
        last_pred_starts = pred_starts
    return lengths.T.ravel()[suffixes]


def merge_runs(
    runs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of distinct strings by binary search, keeping each one's minimum rank."""
    if len(runs) == 1:
        return runs[0]
    mid = len(runs) // 2
    (left, left_ranks), (right, right_ranks) = merge_runs(runs[:mid]), merge_runs(
        runs[mid:]
    )
    indices = np.searchsorted(left, right)
    in_left = left[np.minimum(indices, len(left) - 1)] == right
    left_ranks = left_ranks.copy()
    left_ranks[indices[in_left]] = np.minimum(
        left_ranks[indices[in_left]], right_ranks[in_left]
    )
    insert_at = indices[~in_left]
    return np.insert(left, insert_at, right[~in_left]), np.insert(
        left_ranks, insert_at, right_ranks[~in_left]
    )
