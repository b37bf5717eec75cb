"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

In each iteration every node gets a pseudo-random rank and merges into the lowest-ranked node within
two hops. This shrinks any graph by a constant factor and contracts a hub with all its neighbours in
one step. Iteration continues until no links remain. See Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.operators.graph.links import with_reverse_links, relabel_nodes
from skytally.operators.pinning import Pinned, checkpoint_with_metrics, checkpoint_state


def _elect_leaders(links: DataFrame, keys: Sequence[str], seed: int) -> Pinned:
    def hash_rank(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("node")
        )

    def select_lowest_ranked(candidates: DataFrame, rank: Column) -> DataFrame:
        return aggregate_by(
            candidates, [*keys, F.col("src").alias("node")], leader=F.min(rank)["node"]
        )

    undirected = with_reverse_links(links)
    one_hop_leaders = checkpoint_state(
        select_lowest_ranked(undirected, F.least(hash_rank("src"), hash_rank("dst")))
    )
    two_hop_candidates = undirected.join(
        one_hop_leaders.for_join().withColumnRenamed("node", "dst"), [*keys, "dst"]
    )
    return one_hop_leaders.replaced_by(
        select_lowest_ranked(two_hop_candidates, hash_rank("leader"))
    )


def connected_components(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each node's `component`, labelled by its lowest node ID, and the `component_size`.

    Link direction is ignored. A self-loop only ensures that its node appears in the result.
    """
    remaining = checkpoint_state(links.select(*keys, "src", "dst").distinct())
    leader_mappings = []
    while remaining.rows or not leader_mappings:
        leader_mappings.append(
            _elect_leaders(remaining.frame, keys, seed=len(leader_mappings))
        )
        contracted = relabel_nodes(
            remaining.frame, leader_mappings[-1], keys, "src", "dst"
        )
        remaining = remaining.replaced_by(contracted.filter("src != dst").distinct())
    remaining.release()

    # Compose the mappings in reverse order so that the smallest DataFrames are joined first.
    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        leaders = leaders.replaced_by(
            relabel_nodes(mapping.frame, leaders, keys, "leader")
        )
        mapping.release()
    group_keys = [*keys, "leader"]
    components = aggregate_by(
        leaders.frame, group_keys, component=F.min("node"), component_size=F.count("*")
    )
    members = leaders.frame.join(
        checkpoint_with_metrics(components).for_join(), group_keys
    )
    return members.select(*keys, "node", "component", "component_size")
