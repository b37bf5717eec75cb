"""Count the two-step paths through each node without enumerating them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import null_to_zero
from skytally.functions.rows import explode_rows
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import Pinned, checkpoint_with_metrics


def _count_closed_paths(oriented_edges: Pinned, keys: Sequence[str]) -> DataFrame:
    """For each node v, count the paths a -> v -> b that are closed by a direct edge a -> b.

    `oriented_edges` holds each adjacent pair once, keyed by its lower-degree node. This bounds
    every adjacency list to sqrt(2 * edge count), even for hubs. Each triangle is found at the edge
    between its two lower-degree nodes (Suri and Vassilvitskii, "Counting triangles and the curse
    of the last reducer", 2011).
    """
    adjacency_lists = checkpoint_with_metrics(
        aggregate_by(
            oriented_edges.frame,
            [*keys, "node"],
            reaches=F.collect_list(F.when(F.col("leaves"), F.col("other"))),
            reached_by=F.collect_list(F.when(F.col("arrives"), F.col("other"))),
        )
    )
    outgoing = {"present": "leaves", "a": "node", "b": "other"}
    incoming = {"present": "arrives", "a": "other", "b": "node"}
    directed_edges = oriented_edges.frame.select(
        *keys, explode_rows(outgoing, incoming)
    ).filter("present")
    for endpoint in "ab":
        neighbors = adjacency_lists.for_join().toDF(
            *keys, endpoint, f"{endpoint}_reaches", f"{endpoint}_reached_by"
        )
        directed_edges = directed_edges.join(neighbors, [*keys, endpoint])
    # Given an edge a -> b, the third node precedes a, follows b, or lies between the two.
    path_counts_sql = """concat(
        array(struct(a as node, cardinality(array_intersect(a_reached_by, b_reached_by)) as paths),
              struct(b as node, cardinality(array_intersect(a_reaches, b_reaches)) as paths)),
        transform(array_intersect(a_reaches, b_reached_by), v -> struct(v as node, 1 as paths)))"""
    path_counts = directed_edges.selectExpr(*keys, f"inline({path_counts_sql})")
    return aggregate_by(path_counts, [*keys, "node"], shortcuts=F.sum("paths"))


def count_two_step_paths(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each node's `in_degree`, `out_degree` and two-step path counts.

    `paths` counts the paths through the node between two other distinct nodes. `open_paths` counts
    those whose endpoints have no direct edge in the same direction.
    """
    source_row = {"node": "src", "other": "dst", "is_source": "true"}
    target_row = {"node": "dst", "other": "src", "is_source": "false"}
    endpoints = edges.filter("src != dst").select(
        *keys, explode_rows(source_row, target_row)
    )
    direction_flags = {"leaves": F.max("is_source"), "arrives": ~F.min("is_source")}
    pairs = checkpoint_with_metrics(
        aggregate_by(endpoints, [*keys, "node", "other"], **direction_flags)
    ).frame
    degrees = checkpoint_with_metrics(
        aggregate_by(
            pairs,
            [*keys, "node"],
            degree=F.count("*"),
            in_degree=F.count_if("arrives"),
            out_degree=F.count_if("leaves"),
            mutual=F.count_if(F.col("arrives") & F.col("leaves")),
        )
    )
    pairs_with_degrees = pairs
    for endpoint in ("node", "other"):
        endpoint_degrees = degrees.for_join().selectExpr(
            *keys, f"node as {endpoint}", f"degree as {endpoint}_degree"
        )
        pairs_with_degrees = pairs_with_degrees.join(
            endpoint_degrees, [*keys, endpoint]
        )
    is_degree_ordered = (
        "node_degree < other_degree or (node_degree = other_degree and node < other)"
    )
    closed_paths = _count_closed_paths(
        checkpoint_with_metrics(
            pairs_with_degrees.filter(is_degree_ordered).select(*pairs.columns)
        ),
        keys,
    )
    path_count = F.expr("in_degree * out_degree - mutual")
    return degrees.frame.join(closed_paths, [*keys, "node"], "left").select(
        *keys,
        "node",
        "in_degree",
        "out_degree",
        path_count.alias("paths"),
        (path_count - null_to_zero("shortcuts")).alias("open_paths"),
    )
