"""Test pigeonhole matching against a dynamic-programming edit distance reference."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    find_benchmark_leaks,
    substring_distance,
)
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_same_rows
from tests.support.frames import frame


def substring_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(text: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b"]) + text[pos + rng.randrange(2) :]
    return text


def benchmark(spark, rows):
    return frame(spark, rows, "item_id long, text string")


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abé", min_size=1, max_size=80), st.text("abcé", max_size=120))
def test_myers_distance(pattern, text):
    assert substring_distance(pattern, text) == substring_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.08, 0.2])
def test_index_finds_all_matches_within_error_rate(error_rate):
    rng = Random(1)
    items = ["".join(rng.choices("abc", k=rng.randint(20, 60))) for _ in range(4)]
    index = PieceIndex([*items, "ab" * 15], error_rate)
    for _ in range(150):
        padding = ["".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(2)]
        text = add_typos(rng.choice(index.items), rng.randrange(12), rng).join(padding)
        distances = {
            n: substring_edit_distance(item, text) for n, item in enumerate(index.items)
        }
        expected = {
            n: d
            for n, d in distances.items()
            if d <= int(error_rate * len(index.items[n]))
        }
        assert index.matches(text) == expected


@pytest.mark.parametrize(
    "block_chars", [4_000_000, 150], ids=["one block", "several blocks"]
)
def test_finds_leaks_despite_case_whitespace_and_typos(spark, block_chars):
    first = prose(100, 25)
    second = prose(101, 25, "cc")
    items = [
        (1, first),
        (2, second),
        (3, second),
        (3, second),
        (4, "ka"),
        (5, None),
        (6, ""),
    ]
    rows = [
        (1, f"{prose(1, 50)} {first} {prose(2, 50)}"),
        (2, second.upper().replace(" ", " \n ")),
        (3, f"{first[:40]}#{first[41:90]}##{first[90:]} and {second}"),
        (4, f"{prose(3, 50)} {first[:70]}"),
        (5, prose(4, 300)),
    ]
    result = find_benchmark_leaks(
        documents(spark, rows), benchmark(spark, items), block_chars=block_chars
    )
    expected = [(1, True, [(1, 0)]), (2, True, [(2, 0), (3, 0)])]
    expected += [(3, True, [(1, 3), (2, 0), (3, 0)]), (4, False, []), (5, False, [])]
    assert_same_rows(result.select("doc_id", "contaminated", "leaks"), expected)


def test_edge_case_rows(spark, odd_documents, either_size):
    items = [
        LONG_TEXT[-40:] + " and then some more",
        LONG_TEXT[-150:],
        EDGE_CASE_ROWS[7][1][:90],
    ]
    result = drop_contaminated(
        odd_documents, benchmark(spark, zip([1, 2, None], items))
    )
    assert result.columns == odd_documents.columns
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row not in (EDGE_CASE_ROWS[7], EDGE_CASE_ROWS[10])
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_empty_tables(spark, odd_documents, no_documents):
    assert (
        find_benchmark_leaks(
            no_documents, benchmark(spark, [(1, prose(1, 9))])
        ).collect()
        == []
    )
    result = find_benchmark_leaks(odd_documents, benchmark(spark, []))
    assert_same_rows(
        result.select("contaminated", "leaks"), [(False, [])] * len(EDGE_CASE_ROWS)
    )
