"""Test suffix arrays against naive sorting, and passage deduplication against brute force."""

from os.path import commonprefix
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.queries import run_repeated_passages
from skytally.llm.statements import REPEATED_PASSAGES_SQL
from skytally.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from skytally.llm.suffix_dedup import remove_repeated_passages
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
)
from tests.support.compare import assert_same_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"abc" * 9, b"\xff"]), max_size=80
)


def brute_force_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    ranked = [
        (np.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    results = []
    for rank, doc_id, data in ranked:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                is_duplicate[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        deduped_bytes = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results.append(
            (doc_id, len(data), spans.tolist(), deduped_bytes, int(is_duplicate.sum()))
        )
    return results


@settings(deadline=None, database=None, max_examples=200)
@given(REPETITIVE_BYTES, st.sampled_from([1, 4, 7, 16, 50, 4000]))
def test_suffix_and_lcp_arrays_match_reference(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def test_sorts_shard_too_large_for_packed_keys():
    text = LONG_TEXT.encode()[:1_200_000] * 2
    prefixes = [
        text[i : i + 16]
        for i in build_suffix_array(np.frombuffer(text, np.uint8), 16)[::7]
    ]
    assert prefixes == sorted(prefixes)


def test_merge_runs_keeps_lowest_rank_per_string():
    runs = [
        ([b"a\0", b"cc"], [5, 1]),
        ([b"a\0", b"bb", b"dd"], [2, 7, 7]),
        ([b"cc"], [3]),
    ]
    strings, ranks = merge_runs(
        [(np.array(run, "S2"), np.array(ranks)) for run, ranks in runs]
    )
    assert (strings.tobytes(), ranks.tolist()) == (b"a\0bbccdd", [2, 7, 1, 7])


@pytest.mark.parametrize(("length", "copies"), [(50, 256), (50, 2), (7, 3)])
def test_dedup_matches_brute_force_regardless_of_sharding(
    spark, small_blocks, length, copies
):
    rng = Random(0)
    passage = prose(50, 30, "cc")
    base_text = prose(51, 400, "bb")
    texts = [
        prose(n, 20) + passage[: rng.randint(40, 90)] + prose(-n, 9) for n in range(60)
    ]
    texts += [replace_random_words(base_text, n, n) for n in range(8)] + [base_text] * 6
    texts += [
        "the " * 300,
        "he t" * 40,
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "\0" * 70,
        "\0" * 60,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    deduped_df = remove_repeated_passages(
        documents(spark, rows), length, copies_per_shard=copies
    )
    assert_same_rows(deduped_df.drop("text"), brute_force_suffix_dedup(rows, length))


def test_match_requires_min_length_within_one_document(spark):
    prefix = "0123456789" * 2 + "ABCDE"
    suffix = "FGHIJ" + "abcdefghij" * 2
    rows = [
        (1, f"<{prefix}"),
        (2, f"{suffix}>"),
        (3, f"é{prefix}{suffix}é"),
        (4, f"{prefix}{suffix}è"),
    ]
    rows.append((5, f"-{prefix}{suffix[:-1]}-"))
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert dict(deduped_df.select("doc_id", "text").collect()) == dict(rows) | {
        4: "\ufffd"
    }


def test_edge_case_rows(odd_documents):
    deduped_df = remove_repeated_passages(odd_documents)
    assert_same_rows(
        deduped_df.drop("text"), brute_force_suffix_dedup(EDGE_CASE_ROWS, 50)
    )


def test_empty_table(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REPEATED_PASSAGES_SQL).fetchall()
    assert_same_rows(run_repeated_passages(spark, sample_dir), expected)
