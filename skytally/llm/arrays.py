"""NumPy views of Arrow string columns, and array utilities shared by the operators' tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of a string or binary column and its row offsets (`bounds`).

    Row i is `values[bounds[i]:bounds[i + 1]]`. Null rows are treated as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data_buffer = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    return values.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from concatenated values and row offsets. Inverse of `unpack`."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_lists(bounds: np.ndarray, **fields) -> pa.Array:
    """Build a list-of-structs column from row offsets and flattened field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return true for the first row and wherever any column differs from the previous row."""
    start_mask = np.zeros(len(columns[0]), bool)
    start_mask[:1] = True
    for column in columns:
        start_mask[1:] |= column[1:] != column[:-1]
    return start_mask


def run_bounds(start_mask: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs that begin where `start_mask` is true."""
    return np.append(np.flatnonzero(start_mask), len(start_mask))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values in order of first appearance, and the inverse indices."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian 64-bit word at each byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    word_counts = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, word_counts)
    remaining = np.repeat(lengths, word_counts) - offsets
    words = (
        sliding_uint64(data)[np.repeat(starts, word_counts) + offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(words + remaining.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_bounds(word_counts)[:-1],
    )
