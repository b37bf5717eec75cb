"""An exact self-join on the Jaccard similarity of word shingles, using grouped prefix filtering.

With shingles globally ordered by ascending frequency, two sets can only be similar if their short
prefixes overlap. Sets with the same size and prefix pass or fail that filter together, so it is
applied per group, and only the remaining group pairs are expanded and verified. See Bouros, Ge
and Mamoulis, "Spatio-textual similarity joins", 2012.

1. Order shingles by document frequency. Shingles unique to one document cannot match and are only
   counted. Documents whose prefix contains only unique shingles are pruned.
2. Deduplicate sets with the same size and shared shingles before the shuffle, since they are
   equally similar to any other set. This handles any number of copies and filled-in templates.
3. For each prefix shingle, assign the group to a cell (a bucket keyed by the first document that
   contains the shingle). Groups with overlapping prefixes therefore share a cell, usually just
   one rather than one per shingle.
4. Split skewed cells into stripes (sub-partitions) and pair those into tiles of bounded size. Each
   tile filters, expands and verifies candidates with matrix operations, and returns a spanning
   forest and link counts rather than the pairs.
5. Merge the forests using connected components.

Most of a skewed cell is resolved in linear time, and only the remaining sets are compared with
the whole cell. When counting links, the resolved part is the clique around the cell's centre. When
only components are needed, it is the largest component found by joining one stripe to the cell.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skytally.functions.measures import null_to_zero
from skytally.llm.arrays import (
    lengths_to_bounds,
    distinct,
    bounds_to_run_ids,
    concat_ranges,
    unpack,
)
from skytally.llm.census import KeyStats, map_blocks_with_key_stats
from skytally.llm.cliques import find_cliques
from skytally.llm.corpus import Block, Blocks
from skytally.llm.shingles import Shingles, shingle_sets
from skytally.operators.aggregates import aggregate_by
from skytally.operators.graph.components import connected_components
from skytally.operators.pinning import Pinned, checkpoint_with_metrics, checkpoint_state

_BYTES_PER_WORD = 6
_STRIPE_BYTES = 4 * 1024 * 1024
_MATRIX_CELLS = 1 << 21

_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, set_key binary, group_key binary, prefix_length long,"
    " cells array<long>, shingles binary"
)
_FOREST_SCHEMA = "src long, dst long, links long"
_PROFILE_FIELDS = pa.schema(
    {
        "set_key": pa.binary(),
        "group_key": pa.binary(),
        "prefix_length": pa.int64(),
        "cells": pa.list_(pa.int64()),
        "shingles": pa.binary(),
    }
)


def _build_profiles(
    block: Block, sets: Shingles, census: KeyStats, threshold: Fraction
) -> pa.Table:
    """Return each document's shingle count and, if its prefix can match, its set and group keys.

    The set key hashes the set's size and shared shingles. The shingles (rarest first) and group
    fields are emitted only for the first occurrence of each set in the block.
    """
    sizes = np.diff(sets.bounds)
    is_shared = census.counts > 1
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = (
        np.diff(lengths_to_bounds(is_shared)[sets.bounds]) - min_overlap + 1
    )
    profiles, seen = [{}] * len(sizes), set()
    for doc_idx in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        start, end = sets.bounds[doc_idx : doc_idx + 2]
        shared_idx = start + np.flatnonzero(is_shared[start:end])
        shared_idx = shared_idx[
            np.lexsort([sets.keys[shared_idx], census.counts[shared_idx]])
        ]
        set_key = xxh3_128_digest(
            np.append(sets.keys[shared_idx], np.uint64(end - start))
        )
        profiles[doc_idx] = {"set_key": set_key}
        if set_key not in seen:
            seen.add(set_key)
            prefix = shared_idx[: prefix_lengths[doc_idx]]
            profiles[doc_idx] |= {
                "group_key": xxh3_128_digest(
                    np.append(sets.keys[prefix], np.uint64(end - start))
                ),
                "prefix_length": len(prefix),
                "cells": np.unique(census.marks[prefix]),
                "shingles": sets.keys[shared_idx].tobytes(),
            }
    table = pa.Table.from_pylist(profiles, _PROFILE_FIELDS)
    base_columns = {"doc_id": block.doc_ids.take(sets.rows), "n_shingles": sizes}
    return pa.table(base_columns | dict(zip(table.column_names, table.columns)))


def _count_overlaps(
    items: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute pairwise intersection sizes of the `left` and `right` sets using matrix products."""
    sets, inverse = distinct(np.concatenate([left, right]))
    _, column = distinct(items[concat_ranges(starts[sets], lengths[sets])])
    is_shared = np.bincount(column) > 1
    row = bounds_to_run_ids(lengths_to_bounds(lengths[sets]))[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]
    n_columns = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // max(len(sets), 1))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, n_columns, chunk_size):
        in_chunk = (column >= offset) & (column < offset + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - offset)), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - offset] = 1
        overlaps += (
            incidence[inverse[: len(left)]] @ incidence[inverse[len(left) :]].T
        ).astype(np.int64)
    return overlaps


def _filter_candidate_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Apply size and prefix filters to group pairs, and expand the mask to their member sets."""
    shingles, bounds = unpack(tile["shingles"], np.uint64)
    sizes = tile["n_shingles"].to_numpy()
    prefix_lengths = tile["prefix_length"].to_numpy()
    keys = tile["group_key"].combine_chunks()
    group_ids = pc.index_in(keys, keys).to_numpy()
    (left_groups, left_inverse), (right_groups, right_inverse) = distinct(
        group_ids[left]
    ), distinct(group_ids[right])

    mask = (
        _count_overlaps(shingles, bounds, prefix_lengths, left_groups, right_groups) > 0
    )
    mask |= left_groups[:, None] == right_groups
    smaller, larger = (
        ufunc.outer(sizes[left_groups], sizes[right_groups])
        for ufunc in (np.minimum, np.maximum)
    )
    mask &= smaller * threshold.denominator >= larger * threshold.numerator

    # Groups that share several cells are compared only in the lowest, to avoid duplicate pairs.
    lower_cells = tile["lower_cells"].combine_chunks()
    counts = lower_cells.value_lengths().to_numpy()
    if counts.any():
        cells = lower_cells.flatten().to_numpy()
        mask &= (
            _count_overlaps(
                cells, lengths_to_bounds(counts), counts, left_groups, right_groups
            )
            == 0
        )
        mask &= (left_groups[:, None] != right_groups) | (counts[right_groups] == 0)
    return mask[np.ix_(left_inverse, right_inverse)]


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    root = np.arange(size)
    while (root[src] != root[dst]).any():
        low, high = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the component root and linked document count of each set with a link in the tile.

    Sets in the same `settled` group are not compared again.
    """
    stripes = tile["stripe"].to_numpy()
    left, right = (
        np.flatnonzero(stripes == tile[side][0].as_py()) for side in ("low", "high")
    )
    cluster_ids = pc.coalesce(tile["settled"], tile["node"]).to_numpy()
    candidates = _filter_candidate_pairs(tile, left, right, threshold) & (
        cluster_ids[left, None] != cluster_ids[right]
    )
    if tile["low"][0] == tile["high"][0]:
        candidates = np.triu(candidates, 1)
    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    candidates = candidates[np.ix_(row_mask, col_mask)]

    shingles, bounds = unpack(tile["shingles"], np.uint64)
    sizes = tile["n_shingles"].to_numpy()
    copies = tile["copies"].to_numpy()
    intersection = _count_overlaps(shingles, bounds, np.diff(bounds), left, right)
    union = sizes[left, None] + sizes[right] - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    matches = np.nonzero(candidates & is_similar)
    edges = np.stack([left[matches[0]], right[matches[1]]])
    n_links = np.bincount(edges.ravel(), copies[edges[::-1].ravel()], len(tile)).astype(
        np.int64
    )
    roots = tile["node"].take(_find_component_roots(len(tile), *edges))
    return pa.table({"src": tile["node"], "dst": roots, "links": n_links}).filter(
        n_links > 0
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate rows into tiles, pairing each of a cell's `leading` stripes with every stripe."""
    partner_sql = (
        "explode(sequence(0, if(stripe < leading, stripes, leading) - 1)) as partner"
    )
    return members.selectExpr("*", partner_sql).select(
        "cell",
        F.least("stripe", "partner").alias("low"),
        F.greatest("stripe", "partner").alias("high"),
        F.filter("cells", lambda cell_id: cell_id < F.col("cell")).alias("lower_cells"),
        *("stripe", "node", "settled", "copies"),
        *("n_shingles", "group_key", "prefix_length", "shingles"),
    )


def _join_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    grouped = _tiles(members).groupBy("cell", "low", "high")
    return grouped.applyInArrow(
        lambda tile: _join_tile(tile, threshold), _FOREST_SCHEMA
    )


def _assign_stripes(sets: DataFrame, stripe_sets: int) -> DataFrame:
    """Explode sets by cell and hash-partition each cell into stripes, with one leading stripe.

    Cells that contain only one set are dropped.
    """
    exploded_df = sets.select(F.explode("cells").alias("cell"), "n_shingles")
    stripes_needed = F.greatest(
        F.count("*") / stripe_sets, F.sum("n_shingles") * 8 / _STRIPE_BYTES
    )
    n_stripes = F.least(F.ceil(stripes_needed), F.count("*"))
    cells = checkpoint_with_metrics(
        aggregate_by(
            exploded_df, ["cell"], sets=F.count("*"), stripes=n_stripes
        ).filter("sets > 1")
    )
    members = sets.withColumn("cell", F.explode("cells")).join(cells.for_join(), "cell")
    return members.selectExpr(
        "*", "pmod(xxhash64(node), stripes) as stripe", "1L as leading"
    )


def _restripe_unsettled_first(skewed_df: DataFrame) -> DataFrame:
    """Reassign stripes so that sets outside each cell's largest `settled` group come first."""
    cluster_sizes_df = aggregate_by(
        skewed_df, ["cell", "settled"], size=F.count("settled")
    )
    largest_clusters = checkpoint_with_metrics(
        aggregate_by(
            cluster_sizes_df, ["cell"], main=F.max(F.struct("size", "settled"))
        )
    )
    position_sql = """if(settled = main.settled,
        strays + pmod(xxhash64(node), main.size), pmod(xxhash64(node), strays))"""
    return (
        skewed_df.join(largest_clusters.for_join(), "cell")
        .withColumn("strays", F.expr("sets - main.size"))
        .filter("strays > 0")
        .withColumn("stripe", F.expr(f"{position_sql} * stripes div sets"))
        .withColumn("leading", F.expr("(strays - 1) * stripes div sets + 1"))
        .select(skewed_df.columns)
    )


def _build_link_count_forest(members: DataFrame, threshold: Fraction) -> Pinned:
    """Build a spanning forest that counts every link exactly once per endpoint."""
    cliques = find_cliques(members.filter("stripes > 1"), threshold)
    clusters_df = cliques.for_join().selectExpr("src as node", "dst as settled")
    joined_df = members.join(clusters_df, "node", "left")
    striped_df = joined_df.filter("stripes = 1").union(
        _restripe_unsettled_first(joined_df.filter("stripes > 1"))
    )
    return cliques.replaced_by(cliques.frame.union(_join_tiles(striped_df, threshold)))


def _build_spanning_forest(members: DataFrame, threshold: Fraction) -> Pinned:
    """Build a spanning forest for connectivity only. Its link counts are not meaningful."""
    forest = checkpoint_state(
        _join_tiles(members.withColumn("settled", F.col("node")), threshold)
    )
    clusters_df = connected_components(forest.frame, []).selectExpr(
        "node", "component as settled"
    )
    restriped_df = _restripe_unsettled_first(
        members.filter("stripes > 1").join(clusters_df, "node", "left")
    )
    return forest.replaced_by(forest.frame.union(_join_tiles(restriped_df, threshold)))


def _resolve_components(
    sets: DataFrame, forest: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's per-document `n_links` and its `component` (null if it has no links)."""
    intersection = F.expr("length(shingles) div 8")
    union = 2 * F.col("n_shingles") - intersection
    copies_match = intersection * threshold.denominator >= union * threshold.numerator
    sets = sets.select(
        "set_key", "node", F.when(copies_match, F.col("copies") - 1).alias("own")
    )
    n_links = null_to_zero("own") + null_to_zero("links")
    component = F.when(n_links > 0, F.coalesce("component", "node"))
    link_counts_df = aggregate_by(
        forest, [F.col("src").alias("node")], links=F.sum("links")
    )
    return (
        sets.join(connected_components(forest, []), "node", "left")
        .join(link_counts_df, "node", "left")
        .select("set_key", component.alias("component"), n_links.alias("n_links"))
    )


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    stripe_sets: int = 384,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the document's connected
    component) and, with `count_links`, `n_links` (the number of other documents similar to it).
    The threshold is inclusive. Shingles are compared by 64-bit hashes. `stripe_sets` is the
    approximate number of sets on each side of a tile and does not affect the result.

    Null or blank text has no shingles and no links. Rows with the same id are treated as one
    document with the union of their shingles. A row with a null id has no shingles and a null
    component. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    profiles = checkpoint_state(
        map_blocks_with_key_stats(
            Blocks.of(documents),
            partial(shingle_sets, width=shingle_words),
            partial(_build_profiles, threshold=exact_threshold),
            _PROFILE_SCHEMA,
            bytes_per_key=_BYTES_PER_WORD,
            key_type=np.uint32,
        )
    )
    profile_columns = ("n_shingles", "group_key", "prefix_length", "cells", "shingles")
    sets = checkpoint_state(
        aggregate_by(
            profiles.frame.filter("set_key is not null"),
            ["set_key"],
            node=F.min("doc_id"),
            copies=F.count("*"),
            **{name: F.any_value(name, ignoreNulls=True) for name in profile_columns},
        )
    )
    build_forest = _build_link_count_forest if count_links else _build_spanning_forest
    forest = build_forest(_assign_stripes(sets.frame, stripe_sets), exact_threshold)
    components = sets.replaced_by(
        _resolve_components(sets.frame, forest.frame, exact_threshold)
    )
    singletons_df = profiles.frame.filter("set_key is null")
    result = profiles.replaced_by(
        profiles.frame.join(components.for_join(), "set_key")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) component_id",
            "n_links",
        )
        .union(singletons_df.selectExpr("doc_id", "n_shingles", "doc_id", "0L"))
    )
    forest.release()
    components.release()
    return result.frame if count_links else result.frame.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **similarity_options) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each `jaccard_components` cluster.

    If several rows share a retained id, the one whose text sorts last is kept. Rows with a null id
    are always kept. All input columns are preserved.
    """
    components_df = jaccard_components(
        documents, count_links=False, **similarity_options
    )
    canonical_df = components_df.filter("doc_id = component_id")
    nested_df = documents.select(
        F.col("doc_id").cast("long"), "text", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    ranked_df = nested_df.join(
        canonical_df.hint("merge"), "doc_id", "left_semi"
    ).withColumn("place", row_number)
    return (
        ranked_df.filter("place = 1")
        .select("row.*")
        .union(documents.filter("doc_id is null"))
    )
