"""Single-source shortest paths in each directed graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.operators.graph.network import Network
from skytally.operators.pinning import Pinned


def shortest_paths(
    links: Pinned, sources: Pinned, keys: Sequence[str], cost_columns: Sequence[str]
) -> DataFrame:
    """Compute the minimum path cost from each graph's `start` node to every node.

    Each of the non-negative `cost_columns` is minimised independently and returned as
    `least_<cost>`, which is null for unreachable nodes. Only nodes whose distance decreased in the
    previous step propagate their distances.
    """
    network = Network.of(links.frame.select(*keys, "src", "dst", *cost_columns), keys)
    min_cost_exprs = {
        f"least_{cost}": f"min(least_{cost} + if(own, 0, {cost}))"
        for cost in cost_columns
    }
    unchanged = " and ".join(
        f"{sql} <=> min({name}) filter (where own)"
        for name, sql in min_cost_exprs.items()
    )
    measures = {
        name: F.expr(sql)
        for name, sql in (min_cost_exprs | {"changed": f"not ({unchanged})"}).items()
    }

    def step(state: DataFrame) -> DataFrame:
        return aggregate_by(
            network.send(state, senders="changed"), network.node_key, **measures
        )

    source_nodes = sources.for_join().selectExpr(
        *keys, "start as node", "true as changed"
    )
    nodes = network.nodes.frame.join(source_nodes, [*keys, "node"], "left")
    initial_state = nodes.selectExpr(
        "*", *(f"if(changed, 0d, null) as {name}" for name in min_cost_exprs)
    )
    return network.settle(initial_state, step).frame.select(
        *keys, "node", *min_cost_exprs
    )
