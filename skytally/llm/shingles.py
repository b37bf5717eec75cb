"""Build word shingle sets for measuring document similarity."""

from typing import NamedTuple

import numpy as np

from skytally.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    is_run_start,
    mix64,
    bounds_to_run_ids,
    hash_spans,
)
from skytally.llm.corpus import Block

_LOWERCASE_TABLE = bytes(range(256)).lower()


class Shingles(NamedTuple):
    """Each document's distinct shingle hashes, concatenated and tagged with its id.

    `rows` holds the index of each document's first row in its block.
    """

    keys: np.ndarray
    marks: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


def _hash_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(block.data.tobytes().translate(_LOWERCASE_TABLE), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[block.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, block.bounds
    )


def shingle_sets(block: Block, width: int) -> Shingles:
    """Hash each document's shingles of `width` words. Shorter texts use all their words as one.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Rows that share an id form one
    document. A row with a null id is a document with no shingles.
    """
    word_hashes, word_bounds = _hash_words(block)
    row_indices = bounds_to_run_ids(word_bounds)
    words_remaining = word_bounds[row_indices + 1] - np.arange(len(word_hashes))
    shingle_hashes = word_hashes.copy()
    for offset in range(1, width):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes[:-offset] += word_hashes[offset:] * (
            words_remaining[:-offset] > offset
        )
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    is_shingle = ((words_remaining >= width) | is_run_start(row_indices)) & has_id[
        row_indices
    ]
    keys, key_indices = distinct(mix64(shingle_hashes[is_shingle]))

    is_doc_start = is_run_start(block.ranks) | ~has_id
    first_rows = np.flatnonzero(is_doc_start)
    pairs = np.sort(
        (np.cumsum(is_doc_start) - 1)[row_indices[is_shingle]] << 32 | key_indices
    )
    pairs = pairs[is_run_start(pairs)]
    doc_indices = pairs >> 32
    set_bounds = np.searchsorted(doc_indices, np.arange(len(first_rows) + 1))
    return Shingles(
        keys[pairs & 0xFFFFFFFF],
        block.ranks[first_rows][doc_indices],
        set_bounds,
        first_rows,
    )
