"""Exact top-k Jaccard similarity join that avoids a full self-join on hot items.

Each set is identified by `owner` and its match by `rival`. Candidate pairs come from three steps:

1. Sets are joined directly on rare items.
2. A narrow set, one with few hot items, enumerates every combination of them. Among the sets that
   share only that combination with it, the smallest are the most similar, so it is paired with
   only those.
3. By then most sets have k matches, and the k-th similarity serves as a threshold. Pairs involving
   a wide set are generated only if the two sizes and the remaining items could reach that
   threshold (length and prefix filtering).

The first two steps generate a bounded number of pairs per set, however frequent the hot items are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import Pinned, checkpoint_with_metrics
from skytally.operators.ranking import top_n_per_group

HOT_ITEM_THRESHOLD = 128
MAX_NARROW_ITEMS = 8

_PAIR_COLUMNS = ("owner", "rival")


def _smallest_sets_per_group(
    sets: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the `limit` + 1 smallest sets per group; the extra one allows for a self-match."""
    return top_n_per_group(sets, keys, ["size", "owner"], limit + 1, "_place").drop(
        "_place"
    )


def _pairs_from_rare_items(rare_members: DataFrame, keys: Sequence[str]) -> DataFrame:
    members = rare_members.select(*keys, "item", "owner")
    pairs = members.join(members.withColumnRenamed("owner", "rival"), [*keys, "item"])
    return pairs.selectExpr(*keys, *_PAIR_COLUMNS, "1 as rare")


def _pairs_from_combinations(
    sets: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    subset_masks = sets.filter("not is_wide and cardinality(crowded) > 0").selectExpr(
        "*", "explode(sequence(1, shiftleft(1, cardinality(crowded)) - 1)) as choice"
    )
    combination_sql = (
        "filter(crowded, (item, place) -> bit_get(choice, place) = 1) as combination"
    )
    combinations = subset_masks.selectExpr(*keys, "owner", "size", combination_sql)
    candidates = checkpoint_with_metrics(
        _smallest_sets_per_group(
            combinations, [*keys, "combination"], limit
        ).withColumnRenamed("owner", "rival")
    )
    return combinations.join(candidates.for_join(), [*keys, "combination"]).selectExpr(
        *keys, *_PAIR_COLUMNS, "0 rare"
    )


def _pairs_from_prefix_filter(
    sets: DataFrame, thresholds: DataFrame, keys: Sequence[str], limit: int, crowd: int
) -> DataFrame:
    """Return pairs involving a wide set that could reach the threshold (`bar`) on hot items alone.

    Hot items are sorted rarest first. Given the rarest item two sets share, their intersection is
    bounded by `left`, the number of items from that position onward.
    """

    def explode_hot_items(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", "posexplode(crowded) as (place, item)")
        return exploded.selectExpr("*", "cardinality(crowded) - place as left")

    def can_reach_threshold(max_shared: str, candidate_size: str) -> str:
        return f"{max_shared} / (size + greatest({candidate_size} - {max_shared}, 0)) >= bar"

    bucket_keys = [*keys, "item", "rival_is_wide", "magnitude"]
    candidates = explode_hot_items(
        _smallest_sets_per_group(
            sets.filter("cardinality(crowded) > 0"), [*keys, "crowded"], limit
        )
    )
    renames = {"owner": "rival"} | {
        name: f"rival_{name}" for name in ("size", "left", "is_wide")
    }
    candidates = candidates.withColumn(
        "magnitude", F.floor(F.log2("size"))
    ).withColumnsRenamed(renames)
    num_salts = F.ceil(F.count("*") / crowd)
    buckets = checkpoint_with_metrics(
        aggregate_by(
            candidates, bucket_keys, smallest=F.min("rival_size"), salts=num_salts
        )
    ).for_join()
    candidates = candidates.join(buckets, bucket_keys).selectExpr(
        "*", "pmod(xxhash64(rival), salts) as salt"
    )
    probes = (
        explode_hot_items(
            sets.join(thresholds, [*keys, "owner"], "left").fillna(0.0, "bar")
        )
        .join(buckets, [*keys, "item"])
        .filter("is_wide or rival_is_wide")
        .filter(can_reach_threshold("least(left, pow(2, magnitude + 1))", "smallest"))
        .selectExpr("*", "explode(sequence(0, salts - 1)) as salt")
    )
    pairs = probes.join(candidates, [*bucket_keys, "salt"])
    return pairs.filter(
        can_reach_threshold("least(left, rival_left)", "rival_size")
    ).select(*keys, *_PAIR_COLUMNS)


def _score_pairs(pairs: DataFrame, sets: Pinned, keys: Sequence[str]) -> DataFrame:
    """Deduplicate pairs and add intersection size (`shared`) and Jaccard similarity (`overlap`)."""
    pairs = aggregate_by(
        pairs.filter("owner != rival"), [*keys, *_PAIR_COLUMNS], rare=total("rare")
    )
    for side in _PAIR_COLUMNS:
        select_exprs = (
            f"owner as {side}",
            f"size as {side}_size",
            f"crowded as {side}_crowded",
        )
        pairs = pairs.join(
            sets.for_join().selectExpr(*keys, *select_exprs), [*keys, side]
        )
    intersection_sql = (
        "rare + cardinality(array_intersect(owner_crowded, rival_crowded)) as shared"
    )
    jaccard_sql = "shared / (owner_size + rival_size - shared) as overlap"
    return pairs.selectExpr("*", intersection_sql).selectExpr(
        *keys, *_PAIR_COLUMNS, "shared", jaccard_sql
    )


def _top_matches_per_owner(
    scored_pairs: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    order_by = [F.desc("overlap"), "rival"]
    return top_n_per_group(
        scored_pairs, [*keys, "owner"], order_by, limit, "rival_rank"
    )


def find_candidate_matches(
    members: DataFrame,
    keys: Sequence[str],
    limit: int,
    crowd: int = HOT_ITEM_THRESHOLD,
    max_narrow_items: int = MAX_NARROW_ITEMS,
) -> DataFrame:
    """Return scored candidate pairs, a superset of those returned by `find_most_similar_sets`.

    An item is hot if it appears in more than `crowd` sets. A set is wide if it has more than
    `max_narrow_items` hot items.
    """
    distinct_members = checkpoint_with_metrics(
        members.select(*keys, "owner", "item").distinct()
    ).frame
    hot_items = aggregate_by(
        distinct_members, [*keys, "item"], holders=F.count("*")
    ).filter(F.col("holders") > crowd)
    hot_items = checkpoint_with_metrics(
        hot_items.withColumn("id", F.monotonically_increasing_id())
    )
    tagged_members = distinct_members.join(
        hot_items.for_join(), [*keys, "item"], "left"
    )
    items_by_frequency = F.sort_array(
        F.collect_list(F.when(F.isnotnull("id"), F.struct("holders", "id")))
    )
    sets = aggregate_by(
        tagged_members,
        [*keys, "owner"],
        size=F.count("*"),
        crowded=items_by_frequency["id"],
    )
    sets = checkpoint_with_metrics(
        sets.withColumn("is_wide", F.size("crowded") > max_narrow_items)
    )

    rare_pairs = _pairs_from_rare_items(tagged_members.filter("id is null"), keys)
    initial_matches = checkpoint_with_metrics(
        _score_pairs(
            rare_pairs.union(_pairs_from_combinations(sets.frame, keys, limit)),
            sets,
            keys,
        )
    )
    kth_matches = _top_matches_per_owner(initial_matches.frame, keys, limit).filter(
        F.col("rival_rank") == limit
    )
    thresholds = kth_matches.selectExpr(*keys, "owner", "overlap as bar")
    prefix_pairs = _pairs_from_prefix_filter(sets.frame, thresholds, keys, limit, crowd)
    prefix_pairs = prefix_pairs.join(
        initial_matches.frame, [*keys, *_PAIR_COLUMNS], "left_anti"
    ).withColumn("rare", F.lit(0))
    return initial_matches.frame.union(_score_pairs(prefix_pairs, sets, keys))


def find_most_similar_sets(
    members: DataFrame,
    keys: Sequence[str],
    limit: int,
    crowd: int = HOT_ITEM_THRESHOLD,
    max_narrow_items: int = MAX_NARROW_ITEMS,
) -> DataFrame:
    """Return each set's top `limit` matches among the sets with the same non-null `keys`.

    `members` must have `owner` and `item`. The result has `owner`, `rival`, `rival_rank`, the
    intersection size (`shared`) and the Jaccard similarity (`overlap`). Matches share at least one
    item, and ties are broken by lowest `rival`. `crowd` and `max_narrow_items` only tune
    performance (see `find_candidate_matches`) and do not affect the result.
    """
    top_matches = _top_matches_per_owner(
        find_candidate_matches(members, keys, limit, crowd, max_narrow_items),
        keys,
        limit,
    )
    return top_matches.select(*keys, *_PAIR_COLUMNS, "rival_rank", "shared", "overlap")
