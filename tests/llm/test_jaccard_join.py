"""Test the grouped prefix-filter Jaccard join against brute-force pairwise comparison."""

import re
from fractions import Fraction
from random import Random

import duckdb
import pytest

from skytally.llm import jaccard_join
from skytally.llm.jaccard_join import drop_near_duplicates, jaccard_components
from skytally.llm.queries import run_near_duplicates
from skytally.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.samples import LONG_TEXT, documents, replace_random_words, prose
from tests.support.compare import assert_same_rows


def shingles(text: str, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_jaccard_join(
    rows: list[tuple], threshold: Fraction, width: int
) -> list[tuple]:
    sets = {key: shingles(text, width) for key, text in rows}
    adjacency = {
        key: [
            k
            for k, b in sets.items()
            if k != key and a and len(a & b) >= threshold * len(a | b)
        ]
        for key, a in sets.items()
    }
    component = {}
    for key in sorted(sets):
        stack = [key]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = key
                stack += adjacency[node]
    return [(key, len(sets[key]), component[key], len(adjacency[key])) for key in sets]


@pytest.mark.parametrize(
    ("threshold", "width", "stripe"), [("3/4", 5, 6), ("3/5", 2, 384)]
)
def test_join_matches_brute_force(spark, small_blocks, threshold, width, stripe):
    base = prose(1, 120)
    words = prose(2, 400, "bb").split()
    texts = [replace_random_words(base, seed % 6, seed) for seed in range(90)] + [
        base.upper()
    ] * 20
    texts += [" ".join(words[start : start + 60]) for start in range(0, 300, 6)]
    texts += [f"{prose(3, 25)} {prose(seed, seed % 9)}" for seed in range(100, 140)]
    texts += [f"{prose(4, 50)} unique{i}" for i in range(12)]
    texts += [f"{prose(seed, 9)} field{seed}-{i}" for seed in (5, 6) for i in range(4)]
    texts += [
        prose(6, 9),
        "a b",
        "A\tb\n",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "x " * 50,
        "x " * 9,
    ]
    Random(0).shuffle(texts)
    rows = [(3 * i - 40, text) for i, text in enumerate(texts)]
    args = (documents(spark, rows), float(Fraction(threshold)), width, stripe)
    expected = brute_force_jaccard_join(rows, Fraction(threshold), width)
    assert_same_rows(jaccard_components(*args), expected)
    assert_same_rows(
        jaccard_components(*args, count_links=False), [r[:3] for r in expected]
    )


def test_similarity_threshold_is_inclusive(spark, nothing_is_small):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g"), (3, "a b c d e f")]
    expected = [(1, 4, 1, 1), (2, 3, 1, 1), (3, 2, 3, 0)]
    assert_same_rows(jaccard_components(documents(spark, rows)), expected)


def test_templated_documents_avoid_pairwise_comparison(spark):
    docs = spark.range(100_000).selectExpr(
        "id + 5 as doc_id", f"'{prose(1, 20)} ' || id as text"
    )
    components = jaccard_components(docs).groupBy("component_id", "n_links").count()
    assert_same_rows(components, [(5, 99_999, 100_000)])


def test_dense_cluster_of_distinct_sets_avoids_pairwise_comparison(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def spy_tiles(members):
        tile_row_counts.append(original_tiles(members).count())
        return original_tiles(members)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    base = prose(1, 200)
    for size in (1500, 3000):
        rows = [(key, replace_random_words(base, 2, key)) for key in range(size)]
        components = jaccard_components(documents(spark, rows), stripe_sets=50)
        assert_same_rows(
            components.groupBy("component_id", "n_links").count(), [(0, size - 1, size)]
        )
    assert tile_row_counts[1] <= 2.2 * tile_row_counts[0]


def test_counts_edges_between_clique_and_outliers_once(spark, nothing_is_small):
    base = prose(1, 200)
    rows = [
        (key, replace_random_words(base, (1, 2, 2, 2, 4, 7)[key % 6], key % 150))
        for key in range(200)
    ]
    components = jaccard_components(documents(spark, rows), stripe_sets=16)
    assert_same_rows(components, brute_force_jaccard_join(rows, Fraction(3, 4), 5))


def test_edge_case_rows(odd_documents):
    expected = [(1, 76, 1, 1), (5, 76, 1, 1), (6, 76, 6, 0), (-7, 1, -7, 0)]
    expected += [(key, 0, key, 0) for key in (2, 3, 4, None, None)]
    expected.append((8, len(shingles(LONG_TEXT)), 8, 0))
    assert_same_rows(jaccard_components(odd_documents), expected)


def test_keeps_one_row_per_component_and_preserves_columns(odd_documents):
    result = drop_near_duplicates(odd_documents)
    assert result.columns == odd_documents.columns
    assert_same_rows(
        result.select("doc_id"), [(key,) for key in (1, 2, 3, 4, 6, -7, 8, None, None)]
    )


def test_empty_table(no_documents):
    assert jaccard_components(no_documents).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATES_SQL).fetchall()
    assert_same_rows(run_near_duplicates(spark, sample_dir), expected)
