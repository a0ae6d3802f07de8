"""Brute-force reference implementations of graph metrics, used to verify the Spark operators."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise


def build_adjacency(edges: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a] |= {b} - {a}
        neighbours[b] |= {a} - {b}
    return dict(neighbours)


def shortest_paths_from(
    neighbours: dict[str, set[str]], source: str
) -> dict[str, list[list[str]]]:
    """Return all unweighted shortest paths from the source to each reachable node."""
    visited = frontier = {source: [[source]]}
    while frontier:
        next_frontier = defaultdict(list)
        for node, paths in frontier.items():
            for neighbour in neighbours[node] - visited.keys():
                next_frontier[neighbour] += [[*path, neighbour] for path in paths]
        visited = visited | next_frontier
        frontier = next_frontier
    return visited


def edge_loads(neighbours: dict[str, set[str]], sources: Iterable[str]) -> Counter:
    """Sum each directed edge's share of shortest paths over sources and targets (betweenness)."""
    loads = Counter()
    for source in sources:
        for paths in shortest_paths_from(neighbours, source).values():
            for path in paths:
                for edge in pairwise(path):
                    loads[edge] += 1 / len(paths)
    return loads
