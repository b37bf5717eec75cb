"""Test the three nearest-neighbour operators against brute-force pairwise comparison."""

import math
import random

import pytest

from skytally.operators.fuzzy import (
    MAX_SHORT_TEXT_LENGTH,
    generate_candidate_pairs,
    find_nearest_texts,
)
from skytally.operators.nearest import find_nearest_points
from skytally.operators.similarity import find_candidate_matches, find_most_similar_sets
from tests.support.compare import assert_same_rows
from tests.support.frames import frame

POINTS_SCHEMA = "year int, id string, lat double, lon double"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def haversine_km(point_a: tuple, point_b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point[2:]) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


@pytest.mark.parametrize("crowd", [64, 1], ids=["no crowd", "crowds"])
def test_nearest_texts_match_brute_force_for_short_and_long_strings(spark, crowd):
    rng = random.Random(0)
    alphabet = "abã \N{GRINNING FACE}"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [
        *range(1, 9),
        *range(MAX_SHORT_TEXT_LENGTH - 3, MAX_SHORT_TEXT_LENGTH + 5),
        150,
    ] * 3
    towns = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    towns += [add_typos(town) for town in towns] + towns[:5]
    candidates = [(town, f"T{index}", -index) for index, town in enumerate(towns)]
    queries = {add_typos(town) for town in towns * 2} | {""}

    expected = []
    for query in queries:
        similar_length = [
            row for row in candidates if abs(len(row[0]) - len(query)) <= 2
        ]
        scored = [
            (edit_distance(query, town), priority, code)
            for town, code, priority in similar_length
        ]
        if scored and min(scored)[0] <= 2:
            expected.append((query, min(scored)[2], min(scored)[0]))
    actual = find_nearest_texts(
        frame(spark, [(query,) for query in [*queries, None]], "text string"),
        frame(spark, candidates, "text string, id string, priority int"),
        max_edits=2,
        crowd=crowd,
    )
    assert_same_rows(actual, expected)


def test_candidate_pairs_scale_linearly_for_names_with_long_common_prefix(spark):
    def count_candidate_pairs(num_towns: int) -> int:
        name_expr = "concat('aeroporto internacional de ', substring(md5(string(id)), 1, 12)) as text"
        towns_df = spark.range(num_towns).selectExpr(name_expr, "id", "id as priority")
        return generate_candidate_pairs(towns_df, towns_df, max_edits=2).count()

    assert count_candidate_pairs(600) <= 2.1 * count_candidate_pairs(300)


def test_nearest_points_in_clusters_near_pole_and_across_antimeridian(spark):
    rng = random.Random(0)

    def generate_points(prefix: str, count: int) -> list[tuple]:
        samplers = [
            lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
            lambda: (rng.gauss(-23, 0.05), rng.gauss(-46, 0.05)),
            lambda: (rng.uniform(88, 90), rng.uniform(-180, 180)),
            lambda: (rng.uniform(-2, 2), rng.choice([-1, 1]) * rng.uniform(179, 180)),
        ]
        return [(1, f"{prefix}{n:03}", *rng.choice(samplers)()) for n in range(count)]

    targets = generate_points("T", 400) + [(2, "far", -10.0, 170.0)]
    targets += [
        (3, "west", 0.0, -1.0),
        (3, "east", 0.0, 1.0),
        (3, "east too", 0.0, 1.0),
    ]
    queries = generate_points("P", 120) + [
        (2, "opposite", 10.0, -10.0),
        (3, "between", 0.0, 0.0),
    ]

    expected = []
    for query in queries:
        distance_km, target_id = min(
            (haversine_km(query, t), t[1]) for t in targets if t[0] == query[0]
        )
        expected.append((*query[:2], target_id, distance_km))
    with_unmatched_df = frame(spark, [*queries, (4, "alone", 0.0, 0.0)], POINTS_SCHEMA)
    assert_same_rows(
        find_nearest_points(
            with_unmatched_df, frame(spark, targets, POINTS_SCHEMA), ["year"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    "crowd, narrow",
    [(1000, 8), (8, 2), (1, 8), (1, 0)],
    ids=["no crowd", "some of each", "all narrow", "all wide"],
)
def test_most_similar_sets_match_brute_force_jaccard(spark, crowd, narrow):
    rng = random.Random(crowd)
    item_sets = {
        (year, f"C{owner:02}"): {
            int(40 * rng.random() ** 4) for _ in range(1 + owner % 6)
        }
        for year in (1, 2)
        for owner in range(60)
    }
    expected = []
    for (year, owner), items in item_sets.items():
        matches = sorted(
            (
                -len(items & other_items) / len(items | other_items),
                other_owner,
                len(items & other_items),
            )
            for (other_year, other_owner), other_items in item_sets.items()
            if other_year == year and other_owner != owner and items & other_items
        )
        for rank, (neg_jaccard, other_owner, shared_count) in enumerate(matches[:3], 1):
            expected.append(
                (year, owner, other_owner, rank, shared_count, -neg_jaccard)
            )
    members = [(*key, item) for key, items in item_sets.items() for item in items] * 2
    members_df = frame(spark, members, "year int, owner string, item bigint")
    assert_same_rows(
        find_most_similar_sets(members_df, ["year"], 3, crowd, narrow), expected
    )


def test_candidate_matches_scale_linearly_for_varied_sets_of_frequent_items(spark):
    def count_candidates(num_owners: int) -> int:
        # The first three owners have nearly all 40 items; the rest have up to four each.
        exploded_df = spark.range(num_owners).selectExpr(
            "id", "explode(sequence(1, if(id < 3, 90, 4))) as n"
        )
        members_df = exploded_df.selectExpr(
            "id as owner", "pmod(xxhash64(id, n), 40) as item"
        )
        return find_candidate_matches(members_df, [], 5).count()

    assert count_candidates(6000) <= 2.3 * count_candidates(3000)


def test_item_shared_by_all_sets_does_not_cause_join_explosion(spark):
    # Each group of four owners also shares its own frequent item, so every group has a distinct set.
    # Self-joining even those 20,000 groups on the common item would produce 400 million rows.
    members_df = spark.range(80_000).selectExpr(
        "id as owner", "explode(array(-1, id div 4)) as item"
    )
    actual = (
        find_most_similar_sets(members_df, [], 4, crowd=2)
        .filter("owner = 501")
        .drop("owner")
    )
    expected = [(500, 1, 2, 1.0), (502, 2, 2, 1.0), (503, 3, 2, 1.0), (0, 4, 1, 1 / 3)]
    assert_same_rows(actual, expected)
