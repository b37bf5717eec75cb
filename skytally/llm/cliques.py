"""Find cliques in large groups of near-duplicate shingle sets without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so sets within half the maximum distance of a
centroid are all pairwise similar, and their edge counts follow from the clique size. Any centroid
yields valid cliques. A majority vote over the shingles of a small sample yields large ones.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import unpack
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import Pinned, checkpoint_state

# Approximate number of sets sampled per centroid. Affects performance only, not the edges found.
_CENTROID_SAMPLE_SIZE = 12


def _compute_centroid(voters: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        unpack(voters["shingles"], np.uint64)[0], return_counts=True
    )
    centroid = shingles[2 * counts > len(voters)]
    return pa.table({"cell": voters["cell"][:1], "centre": [centroid.tobytes()]})


def _count_shared_shingles(shingles: pa.Array, centres: pa.Array) -> pa.Array:
    pairs = zip(shingles.to_pylist(), centres.to_pylist())
    merged = (
        np.sort(np.frombuffer(shingle_set + centroid, np.uint64))
        for shingle_set, centroid in pairs
    )
    return pa.array(
        [np.count_nonzero(keys[1:] == keys[:-1]) for keys in merged], pa.int64()
    )


def find_cliques(candidates_df: DataFrame, threshold: Fraction) -> Pinned:
    """Return each clique member (`src`), its clique's lowest node (`dst`) and its degree (`links`).

    The degree counts every copy of the other members. `candidates_df` has one row per `node` and
    `cell`, with the cell size (`sets`) and the node's `copies`, `n_shingles` and shared `shingles`.
    Each set belongs to at most one clique.
    """
    sample_df = candidates_df.filter(
        f"pmod(xxhash64(node), sets) < {_CENTROID_SAMPLE_SIZE}"
    ).select("cell", "shingles")
    centroids = checkpoint_state(
        sample_df.groupBy("cell").applyInArrow(
            _compute_centroid, "cell long, centre binary"
        )
    )
    intersection_size = F.arrow_udf(_count_shared_shingles, "long")(
        "shingles", "centre"
    )
    min_similarity = (1 + threshold) / 2
    union_size = F.expr("n_shingles + length(centre) div 8") - intersection_size
    is_similar = (
        intersection_size * min_similarity.denominator
        >= union_size * min_similarity.numerator
    )
    similar_df = candidates_df.join(centroids.for_join(), "cell").filter(is_similar)
    members = centroids.replaced_by(
        aggregate_by(similar_df, ["node", "copies"], clique=F.min("cell"))
    )
    clique_stats_df = with_group_totals(
        members, ["clique"], dst=F.min("node"), size=F.sum("copies")
    ).frame
    return members.replaced_by(
        clique_stats_df.selectExpr("node as src", "dst", "size - copies as links")
    )
