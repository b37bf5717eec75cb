"""Community detection on a single weighted, undirected graph by greedy modularity maximisation.

In each iteration every community picks the neighbour with the highest modularity gain and merges
into it if that neighbour has greater strength (weighted degree) and is not itself moving; the graph
is then contracted. Many communities can merge into one hub at once, so few iterations are needed.
Merges follow links, which keeps communities connected, and never lower modularity. Weights are
integers, so no decision depends on summation order.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.operators.aggregates import first_per_key, aggregate_by, with_group_totals
from skytally.operators.graph.components import connected_components
from skytally.operators.graph.links import with_reverse_links, relabel_nodes
from skytally.operators.joins import join_role_playing_dimension
from skytally.operators.pinning import Pinned, checkpoint_with_metrics, checkpoint_state
from skytally.session import run_concurrently

# Merging stops when the total modularity gain of all proposed merges is at most this value.
MIN_MODULARITY_GAIN = 0.0001
_PASSES_PER_RELABELLING = 10


def _contract_graph(links: Pinned, leaders: Pinned) -> DataFrame:
    leader_links = relabel_nodes(links.frame, leaders, [], "src", "dst")
    return aggregate_by(leader_links, ["src", "dst"], weight=F.sum("weight"))


def _compute_modularity(links: DataFrame, total_weight: int) -> float:
    """Compute the modularity of a contracted graph whose self-loops hold intra-community weight."""
    internal_fraction = (
        total("weight", F.col("src").eqNullSafe(F.col("dst"))) / total_weight
    )
    communities = aggregate_by(
        links, ["src"], part=internal_fraction - (F.sum("weight") / total_weight) ** 2
    )
    return communities.agg(total("part")).first()[0]


def _propose_merges(links: Pinned, total_weight: int) -> Pinned:
    """Return each community's best merge, provided the target has greater strength.

    The best merge overall is always included.
    """
    with_strengths = with_group_totals(links, ["dst"], other=F.sum("weight"))
    with_strengths = with_group_totals(
        with_strengths, ["src"], own=F.sum("weight")
    ).frame
    gain = 2 * (
        F.col("weight") / total_weight
        - (F.col("own") / total_weight) * (F.col("other") / total_weight)
    )
    candidates = with_strengths.withColumn("gain", gain).filter(
        "src != dst and gain > 0"
    )
    best_merges = first_per_key(candidates, ["src"], F.struct(-F.col("gain"), "dst"))
    return checkpoint_with_metrics(
        best_merges.filter("other > own or (other = own and dst < src)"),
        gain=F.sum("gain"),
    )


def _accept_merges(proposals: Pinned, total_weight: int) -> Pinned:
    """Return the merges to apply in this iteration, as a mapping from `node` to `leader`.

    Communities with the same target also merge with each other, which can cost each one modularity
    in proportion to the others' combined strength. Proposals whose gain exceeds that cost are
    accepted; if a target has none, only its best proposal is accepted.
    """
    merge_sources = proposals.for_join().selectExpr("src as dst")
    proposals = proposals.transform(
        lambda df: df.join(merge_sources, "dst", "left_anti")
    )
    proposals = with_group_totals(proposals, ["dst"], crowd=F.sum("own"))
    is_safe = F.col("gain") > (F.col("own") / total_weight) * (
        F.expr("crowd - own") / total_weight
    )
    best_source = F.min_by("src", F.struct(-F.col("gain"), "src"))
    evaluated = with_group_totals(
        proposals, ["dst"], any_safe=F.max(is_safe), best=best_source
    ).frame
    accepted = evaluated.filter(is_safe | F.expr("not any_safe and src = best"))
    return checkpoint_with_metrics(accepted.selectExpr("src as node", "dst as leader"))


def _merge_greedily(
    links: Pinned, members: Pinned, total_weight: int
) -> tuple[Pinned, Pinned]:
    """Merge linked communities until convergence; return updated `members` and contracted links."""
    for iteration in count(1):
        proposals = _propose_merges(links, total_weight)
        if not proposals.rows or proposals.metrics["gain"] <= MIN_MODULARITY_GAIN:
            break
        merges = _accept_merges(proposals, total_weight)
        links = links.replaced_by(_contract_graph(links, merges))
        members = members.transform(lambda df: relabel_nodes(df, merges, [], "leader"))
        if iteration % _PASSES_PER_RELABELLING == 0:
            members = members.replaced_by(members.frame)
    return members, links


def modularity_communities(links: DataFrame, known_groups: DataFrame) -> DataFrame:
    """Return each node's `strength` and `community`, labelled by the community's lowest node ID.

    `links` holds each unordered pair once, with a positive integer `weight`. `known_groups` maps
    each node to a baseline `group`, with null treated as a group of its own. The result has at
    least the baseline's modularity: if merging from singletons scores lower, merging restarts from
    the connected components of those groups.
    """
    undirected, groups = run_concurrently(
        links.sparkSession,
        lambda: checkpoint_with_metrics(
            with_reverse_links(links.select("src", "dst", "weight")),
            whole=F.sum("weight"),
        ),
        lambda: checkpoint_with_metrics(known_groups.select("node", "group")),
    )
    total_weight = undirected.metrics["whole"] or 1
    nodes = aggregate_by(
        undirected.frame, [F.col("src").alias("node")], strength=F.sum("weight")
    )
    singletons = checkpoint_with_metrics(nodes.withColumn("leader", F.col("node")))
    roles = {"src": ["src_group"], "dst": ["dst_group"]}
    links_with_groups = join_role_playing_dimension(
        undirected.frame, groups.for_join(), roles
    )
    group_links = links_with_groups.selectExpr(
        "src_group as src", "dst_group as dst", "weight"
    )
    (members, contracted), baseline_modularity = run_concurrently(
        links.sparkSession,
        lambda: _merge_greedily(undirected, singletons, total_weight),
        lambda: _compute_modularity(group_links, total_weight),
    )
    if (
        _compute_modularity(contracted.frame, total_weight)
        < baseline_modularity - 1e-12
    ):
        components = connected_components(
            links_with_groups.filter("src_group <=> dst_group"), []
        )
        components = checkpoint_with_metrics(
            components.selectExpr("node", "component as leader")
        )
        component_links = checkpoint_state(_contract_graph(undirected, components))
        members, _ = _merge_greedily(
            component_links,
            checkpoint_with_metrics(
                relabel_nodes(singletons.frame, components, [], "leader")
            ),
            total_weight,
        )

    labelled = with_group_totals(
        checkpoint_with_metrics(members.frame), ["leader"], community=F.min("node")
    ).frame
    return labelled.select("node", "strength", "community")
