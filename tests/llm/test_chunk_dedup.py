"""Test content-defined chunking, and chunk deduplication against a brute-force reference."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import unpack
from skytally.llm.chunk_dedup import (
    GEAR,
    chunk_bounds,
    gear_hashes,
    remove_repeated_chunks,
)
from skytally.llm.corpus import Block
from tests.llm.samples import EDGE_CASE_ROWS, documents, replace_random_words, prose
from tests.support.compare import assert_same_rows


def split_into_chunks(*texts: str) -> list[bytes]:
    block = Block(0, pa.array(range(len(texts))), *unpack(pa.array(texts)))
    return [
        block.data[a:b].tobytes() for a, b in pairwise(chunk_bounds(block, 32, 128))
    ]


def test_gear_hashes_match_sequential_rolling_hash():
    data = prose(1, 40, "cc").encode()
    value = 0
    expected = []
    for byte in data:
        value = ((value << 1) + int(GEAR[byte])) & 0xFFFF
        expected.append(value)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunking_is_lossless_utf8_aligned_and_independent_per_document():
    texts = [
        prose(1, 300, "cc"),
        "",
        "ab",
        "語" * 400,
        "the " * 200,
        prose(2, 7),
        "😀x" * 90,
    ]
    chunks = split_into_chunks(*texts)
    assert "".join(chunk.decode() for chunk in chunks) == "".join(texts)
    assert max(map(len, chunks)) <= 128 + 3
    assert chunks == [chunk for text in texts for chunk in split_into_chunks(text)]


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"new {text[:5000]}!{text[5000:]}")
    assert len(before) > 300 and len(set(after) - set(before)) <= 6


def test_chunk_removal_matches_brute_force(spark, small_blocks):
    base = prose(50, 300, "bb")
    rows = list(
        enumerate(
            [
                *(replace_random_words(base, n, n) for n in range(30)),
                base,
                base,
                prose(3, 90),
            ]
        )
    )
    seen, expected = set(), []
    for key, text in rows:
        expected.append(
            (
                key,
                b"".join(c for c in split_into_chunks(text) if c not in seen).decode(),
            )
        )
        seen.update(split_into_chunks(text))
    result = remove_repeated_chunks(documents(spark, rows[::-1]), min_run_bytes=0)
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_duplicate_run_removal_matches_brute_force(spark, small_blocks):
    base = prose(50, 150, "cc")
    rows = list(
        enumerate(
            [*(replace_random_words(base, 2 * n, n) for n in range(20)), base, base]
        )
    )
    seen, expected = set(), []
    for key, text in rows:
        chunks = split_into_chunks(text)
        runs = {
            (a, b): tuple(chunks[a:b])
            for a, b in combinations(range(len(chunks) + 1), 2)
        }
        removed_indices = {
            i for (a, b), run in runs.items() if run in seen for i in range(a, b)
        }
        remaining = b"".join(
            chunk for i, chunk in enumerate(chunks) if i not in removed_indices
        )
        expected.append((key, remaining.decode()))
        seen.update(run for run in runs.values() if sum(map(len, run)) >= 100)
    result = remove_repeated_chunks(documents(spark, rows[::-1]))
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_keeps_text_whose_chunks_repeat_only_in_short_runs(spark):
    text = prose(7, 120)
    fragments = [text[start : start + 160] for start in range(0, len(text), 8)]
    assert set(split_into_chunks(text)) <= set(split_into_chunks(*fragments))
    docs = documents(spark, list(enumerate([*fragments, text])))
    result = remove_repeated_chunks(docs, min_run_bytes=200)
    assert result.filter(result.doc_id == len(fragments)).first().text == text


def test_removes_short_texts_only_if_exact_duplicates(spark):
    rows = [(1, "thank you"), (2, "thank you"), (3, "thank you all")]
    result = remove_repeated_chunks(documents(spark, rows))
    assert_same_rows(result.select("doc_id", "text"), [rows[0], (2, ""), rows[2]])


def test_removes_duplicate_passages_but_keeps_common_phrases(spark, small_blocks):
    passage, phrase = prose(500, 51), prose(501, 14)
    rows = [
        (n, f"{prose(n, 20 + n)} {passage} {prose(n + 100, 30)}") for n in range(40)
    ]
    rows += [
        (n, f"{prose(n, 40)} {phrase} {prose(n + 100, 40)}") for n in range(40, 80)
    ]
    result = remove_repeated_chunks(documents(spark, rows)).collect()
    assert {row.doc_id for row in result if row.n_removed} == set(range(1, 40))
    for row in (row for row in result if row.n_removed):
        [(start, end)], text = row.spans, rows[row.doc_id][1]
        assert (
            end - start > 0.6 * len(passage) and row.text == text[:start] + text[end:]
        )


def test_edge_case_rows(odd_documents):
    expected = [(key, "" if key == 5 else text or "") for key, text in EDGE_CASE_ROWS]
    assert_same_rows(
        remove_repeated_chunks(odd_documents).select("doc_id", "text"), expected
    )


def test_empty_table(no_documents):
    assert remove_repeated_chunks(no_documents).collect() == []
