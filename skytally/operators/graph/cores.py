"""Exact k-core decomposition.

Starting from its degree, each node repeatedly lowers its estimate (`level`) to the largest k for
which k of its neighbours are at level k or above. The levels converge to the core numbers
(Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition", 2013).

Each node keeps a histogram of its neighbours' levels, whose size for a hub stays near the square
root of the link count. Only nodes whose level has just decreased send updates to their neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.operators.graph.links import with_reverse_links
from skytally.operators.graph.network import Network
from skytally.operators.pinning import checkpoint_with_metrics

_VOTE_DELTA_SQL = (
    "array(struct(core as level, 1L as votes), struct(former as level, -1L as votes))"
)

# Computes the h-index from a running total of neighbour counts, in descending level order.
_H_INDEX_SQL = """aggregate(
    tally,
    struct(0L as votes, 0L as best),
    (above, next) -> struct(
        above.votes + next.votes as votes,
        greatest(above.best, least(next.level, above.votes + next.votes)) as best)
).best"""


def core_numbers(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each node's number of distinct `neighbours` and its `core` number.

    Link direction and self-loops are ignored.
    """
    undirected = checkpoint_with_metrics(
        with_reverse_links(
            links.select(*keys, "src", "dst").filter("src != dst")
        ).distinct()
    )
    network = Network.of(undirected.frame, keys)
    node_key = network.node_key

    def step(state: DataFrame) -> DataFrame:
        messages = network.send(state, senders="changed").selectExpr(
            *node_key,
            "if(own, core, null) as held",
            f"inline(if(own, tally, {_VOTE_DELTA_SQL}))",
        )
        level_counts = aggregate_by(
            messages, [*node_key, "level"], votes=F.sum("votes"), held=F.max("held")
        )
        non_empty_bin = F.when(F.col("votes") > 0, F.struct("level", "votes"))
        histogram = F.sort_array(F.collect_list(non_empty_bin), asc=False)
        return (
            aggregate_by(level_counts, node_key, tally=histogram, former=F.max("held"))
            .selectExpr("*", f"{_H_INDEX_SQL} as core")
            .selectExpr("*", "core < former as changed")
        )

    empty_histogram = "array(struct(0L as level, 0L as votes)) as tally"
    initial_state = network.nodes.frame.selectExpr(
        *node_key,
        empty_histogram,
        "0L as former",
        "out_degree as core",
        "true as changed",
    )
    neighbour_count = (
        "aggregate(tally.votes, 0L, (sum, votes) -> sum + votes) as neighbours"
    )
    return network.settle(initial_state, step).frame.selectExpr(
        *keys, "node", neighbour_count, "core"
    )
