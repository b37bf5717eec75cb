"""Reference implementations of the graph algorithms, using dense matrices."""

import numpy as np


def adjacency_matrix(weights: dict[tuple, float]) -> tuple[list, np.ndarray]:
    """Return the sorted nodes and adjacency matrix for weights keyed by (source, destination)."""
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, destination), weight in weights.items():
        matrix[nodes.index(source), nodes.index(destination)] = weight
    return nodes, matrix


def undirected_adjacency_matrix(edges) -> tuple[list, np.ndarray]:
    """Return the sorted nodes and a symmetric, unweighted adjacency matrix."""
    nodes, matrix = adjacency_matrix(dict.fromkeys(edges, 1))
    return nodes, np.maximum(matrix, matrix.T)


def pagerank(weights: dict[tuple, float]) -> dict:
    """Compute PageRank by solving directly for the random walk's stationary distribution."""
    nodes, matrix = adjacency_matrix(weights)
    matrix[matrix.sum(axis=1) == 0] = 1
    transitions = matrix / matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T, teleport
            ).tolist(),
        )
    )


def shortest_path_lengths(weights: dict[tuple, float]) -> dict[tuple, float]:
    """Compute all-pairs shortest path lengths (Floyd-Warshall), with infinity if unreachable."""
    nodes, matrix = adjacency_matrix(weights)
    matrix[matrix == 0] = np.inf
    np.fill_diagonal(matrix, 0)
    for k in range(len(nodes)):
        matrix = np.minimum(matrix, matrix[:, [k]] + matrix[k])
    return {
        (a, b): float(matrix[i, j])
        for i, a in enumerate(nodes)
        for j, b in enumerate(nodes)
    }


def cores(edges) -> list[tuple]:
    """Return (node, degree, core number) tuples by repeatedly removing the minimum-degree node."""
    nodes, matrix = undirected_adjacency_matrix(edges)
    remaining = list(range(len(nodes)))
    core_number = 0
    results = []
    while remaining:
        degrees = matrix[np.ix_(remaining, remaining)].sum(axis=1)
        core_number = max(core_number, int(degrees.min()))
        index = remaining.pop(degrees.argmin())
        results.append((nodes[index], int(matrix[index].sum()), core_number))
    return results


def betweenness(edges) -> list[tuple]:
    """Return (node, degree, normalized betweenness centrality) tuples, computed by brute force."""
    nodes, matrix = undirected_adjacency_matrix(edges)
    n = len(nodes)
    path_counts = np.eye(n)
    dist = np.where(np.eye(n), 0, np.inf)
    frontier = np.eye(n)
    for depth in range(1, n):
        frontier = (frontier @ matrix) * (path_counts == 0)
        dist[frontier > 0] = depth
        path_counts += frontier
    results = []
    for k, node in enumerate(nodes):
        paths_via_node = (dist[:, [k]] + dist[k] == dist) * np.outer(
            path_counts[k], path_counts[k]
        )
        fractions = np.delete(
            np.delete(paths_via_node / np.maximum(path_counts, 1), k, 0), k, 1
        )
        n_pairs = max((n - 1) * (n - 2), 1)
        results.append((node, int(matrix[k].sum()), float(fractions.sum() / n_pairs)))
    return results


def modularity_matrix(weights: dict[tuple, float], communities: dict) -> np.ndarray:
    """Return observed minus expected weight share per community pair; the trace is modularity."""
    nodes, matrix = adjacency_matrix(weights)
    labels = list(set(map(communities.get, nodes)))
    membership = np.eye(len(labels))[
        [labels.index(communities.get(node)) for node in nodes]
    ]
    shares = membership.T @ (matrix + matrix.T) @ membership / (2 * matrix.sum())
    return shares - np.outer(shares.sum(axis=1), shares.sum(axis=1))


def assert_good_communities(
    weights: dict[tuple, float], actual: dict, baseline: dict
) -> None:
    """Assert that communities are connected, are labelled by their lowest node, reach at least the
    baseline's modularity, and would gain little modularity from merging any pair.
    """
    assert set(actual) == {node for edge in weights for node in edge}
    internal_edges = [edge for edge in weights if actual[edge[0]] == actual[edge[1]]]
    dist = shortest_path_lengths(
        dict.fromkeys(internal_edges + [edge[::-1] for edge in internal_edges], 1)
    )
    for node, label in actual.items():
        assert label == node or (label < node and dist[label, node] < np.inf)
    modularity = modularity_matrix(weights, actual)
    assert (
        np.trace(modularity) >= np.trace(modularity_matrix(weights, baseline)) - 1e-12
    )
    assert (2 * (modularity - np.diag(np.diag(modularity)))).max() <= 0.001
