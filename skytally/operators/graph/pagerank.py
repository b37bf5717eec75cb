"""Weighted PageRank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.graph.network import Network
from skytally.operators.pinning import checkpoint_with_metrics


def pagerank(
    links: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute each node's `score` from links with a positive `weight`; scores sum to 1 per graph.

    Teleportation, including from dangling nodes, is uniform over all nodes. It only scales the
    solution, so the iteration omits it and needs no graph-wide sum until the final normalisation.
    Iteration stops when no score changes by more than the relative `tolerance` in one step.
    """
    weighted = checkpoint_with_metrics(
        links.selectExpr(*keys, "src", "dst", "double(weight) as weight")
    )
    with_out_weight = with_group_totals(
        weighted, [*keys, "src"], leaving=F.sum("weight")
    ).frame
    network = Network.of(
        with_out_weight.selectExpr(*keys, "src", "dst", "weight / leaving as share"),
        keys,
    )
    visits = 1 + damping * total(F.col("visits") * F.col("share"))
    changed = F.abs(visits - total("visits", F.col("own"))) > tolerance * visits

    def step(state: DataFrame) -> DataFrame:
        messages = network.send(state, senders="true")
        return aggregate_by(messages, network.node_key, visits=visits, changed=changed)

    initial_state = network.nodes.frame.withColumn("visits", F.lit(1 / (1 - damping)))
    totals = with_group_totals(
        network.settle(initial_state, step), keys, everywhere=F.sum("visits")
    ).frame
    return totals.selectExpr(*keys, "node", "visits / everywhere as score")
