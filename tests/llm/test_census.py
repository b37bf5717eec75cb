"""Test fingerprint statistics against naive counting, with aggregation trees of varying depth."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm.census import (
    DEFAULT_FAN_IN,
    FAN_IN_SETTING,
    map_blocks_with_key_stats,
)
from skytally.llm.corpus import Blocks
from skytally.session import changed_settings
from tests.llm.samples import documents
from tests.support.compare import assert_same_rows

# One number appears in every document, some in two or three, and some in only one.
ROWS = [
    (key, f"7 {100 + key % 250} {1000 + key} {2000 + key} {2000 + key}")
    for key in range(600)
]


def count_number_occurrences(blocks: Blocks, key_type: type):
    """Return each occurrence of a number with its corpus-wide count and first document."""

    def extract_keys(block):
        texts = [
            part.tobytes().split() for part in np.split(block.data, block.bounds[1:-1])
        ]
        numbers = np.array([int(word) for text in texts for word in text], np.int64)
        keys = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        doc_ranks = np.repeat(block.ranks, [len(text) for text in texts])
        return SimpleNamespace(numbers=numbers, keys=keys, marks=doc_ranks)

    def build_output(block, extracted, key_stats):
        return pa.table(
            [extracted.marks, extracted.numbers, *key_stats],
            ["doc_id", "number", "n", "first"],
        )

    schema = "doc_id long, number long, n long, first long"
    return map_blocks_with_key_stats(
        blocks, extract_keys, build_output, schema, bytes_per_key=5, key_type=key_type
    )


@pytest.mark.parametrize(
    ("fan_in", "key_type"),
    [(DEFAULT_FAN_IN, np.uint64), (4, np.uint64), (2, np.uint32)],
)
def test_returns_count_and_first_document_per_occurrence(
    spark, small_blocks, fan_in, key_type
):
    occurrences = [(key, int(word)) for key, text in ROWS for word in text.split()]
    counts = Counter(number for _, number in occurrences)
    first_doc = {number: key for key, number in reversed(occurrences)}
    blocks = Blocks.of(documents(spark, [*ROWS, (600, None), (None, "")]))
    assert blocks.count > 4
    with changed_settings(spark, {FAN_IN_SETTING: fan_in}):
        result = count_number_occurrences(blocks, key_type)
    assert_same_rows(
        result, [(key, n, counts[n], first_doc[n]) for key, n in occurrences]
    )


@pytest.mark.parametrize("size", [0, 30])
def test_handles_corpus_without_duplicate_keys(spark, size):
    blocks = Blocks.of(documents(spark, [(key, str(key)) for key in range(size)]))
    with changed_settings(spark, {FAN_IN_SETTING: 2}):
        result = count_number_occurrences(blocks, np.uint64)
    assert_same_rows(result, [(key, key, 1, key) for key in range(size)])


def test_rejects_fan_in_below_two(spark, no_documents):
    with changed_settings(spark, {FAN_IN_SETTING: 1}), pytest.raises(
        ValueError, match="least 2"
    ):
        count_number_occurrences(Blocks.of(no_documents), np.uint64)
