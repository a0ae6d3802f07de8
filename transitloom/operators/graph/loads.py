"""Join-based edge loads (betweenness), for graphs too large for one task.

Every path between the two sides of a bridge crosses it, so its load is upstream sources times
downstream nodes. Only edges on cycles are searched, with each node weighted by its attached
subgraphs (Sariyüce et al., "Shattering and compressing networks for betweenness centrality", 2013).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from transitloom.execution import materialize
from transitloom.operators.graph import paths
from transitloom.operators.graph.contraction import contract
from transitloom.operators.graph.frontier import StepResults, join_outgoing_edges
from transitloom.operators.rows import union_all

_MASSES = ("nodes", "sources")


def _sum_masses(masses: DataFrame, *group_cols: Column | str) -> DataFrame:
    return masses.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _MASSES)
    )


def _edge_flows(removed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the links of removed nodes in both directions, with the flow on each.

    The outflow on a node's first link is its `own` mass plus the inflow on its second link.
    """
    link = col("link")
    is_first = col("place") == 0

    def build_edge(src: Column, dst: Column, sign: int) -> Column:
        flows = [
            (sign * when(is_first, col(m) + col("own")[m]).otherwise(-col(m))).alias(m)
            for m in _MASSES
        ]
        return struct(
            src.alias("src"), dst.alias("dst"), link["via"].alias("via"), *flows
        )

    node, neighbour = col("node"), link["dst"]
    edge_pair = array(build_edge(node, neighbour, 1), build_edge(neighbour, node, -1))
    links = removed.select("*", posexplode("links").alias("place", "link"))
    return links.filter(link["is_single"]).select(*keys, inline(edge_pair))


def find_bridges(edges: DataFrame, masses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return bridges in both directions, with upstream `nodes` and `sources` and the nodes `ahead`.

    Each key is one connected graph, and `masses` counts the `nodes` and `sources` at each `node`.
    A leaf's edge is a bridge, as are both halves of a shortcut that is a bridge, unless parallel
    edges were merged into it. This finds all bridges except those between two meshed subgraphs.
    """
    edge_keys = [*keys, "src", "dst"]

    def merge_edges(df: DataFrame) -> DataFrame:
        is_single = (count("*") == 1) & bool_and("is_single")
        return df.groupBy(*edge_keys).agg(
            F.min("via").alias("via"), is_single.alias("is_single")
        )

    def build_attrs(node: Column) -> list[Column]:
        return [node.alias("via"), lit(True).alias("is_single")]

    base_edges = edges.select(*edge_keys, *build_attrs(lit(None).cast("string")))
    weighted_rounds, current_masses = [], masses
    for removed in contract(
        base_edges, keys, lambda *_: build_attrs(col("node")), merge_edges
    ).rounds:
        joined = materialize(current_masses.join(removed, [*keys, "node"], "left"))
        weighted_rounds.append(
            joined.select(*keys, "node", "links", struct(*_MASSES).alias("own"))
        )
        current_masses = _sum_masses(
            joined, *keys, coalesce(col("links")[0]["dst"], "node").alias("node")
        )

    zero_masses = {name: lit(0).cast("bigint") for name in _MASSES}
    bridges = StepResults(
        base_edges.filter(lit(False)).drop("is_single").withColumns(zero_masses)
    )
    for removed in reversed(weighted_rounds):
        leaves = removed.filter(size("links") == 1).withColumns(zero_masses)
        shortcuts = (
            bridges.together()
            .withColumnRenamed("via", "node")
            .join(removed, [*keys, "node"])
        )
        inner_nodes = shortcuts.filter(col("dst") == col("links")[0]["dst"]).drop(
            "src", "dst"
        )
        bridges.add(_edge_flows(leaves.unionByName(inner_nodes), keys))

    # For an edge directed against the flow, the upstream mass is the graph total minus that flow.
    totals = _sum_masses(masses, *keys).select(*keys, struct(*_MASSES).alias("whole"))
    is_reversed = (col("nodes") < 0).cast("int")
    return (
        bridges.together()
        .filter(col("via").isNull())
        .join(materialize(totals), list(keys))
        .withColumns(
            {name: col(name) + is_reversed * col("whole")[name] for name in _MASSES}
        )
        .select(
            *edge_keys, *_MASSES, (col("whole.nodes") - col("nodes")).alias("ahead")
        )
    )


def _bfs_levels(
    edges: DataFrame, masses: DataFrame, keys: Sequence[str]
) -> StepResults:
    """Return the nodes at each hop count from each source. The last level is empty.

    Each row has the `path_count` to its node and the `sources` and `nodes` masses of its endpoints.
    """
    state_cols = [*keys, "source", "node"]
    initial_values = {"source": col("node"), "path_count": lit(1.0)}
    levels = StepResults(masses.filter(col("sources") > 0).withColumns(initial_values))
    while levels.sizes[-1]:
        reached = (
            join_outgoing_edges(levels[-1].drop("nodes"), edges, keys)
            .groupBy(*keys, "source", col("dst").alias("node"), *_MASSES)
            .agg(F.sum("path_count").alias("path_count"))
        )
        # Edges are bidirectional, so an already visited neighbour is at most one level back.
        levels.add(reached.join(union_all(levels[-2:]), state_cols, "left_anti"))
    return levels


def cycle_loads(
    edges: DataFrame, masses: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return partial loads per BFS level, to be summed. Edges carry their `dst`'s `nodes` mass.

    Accumulates backward from the farthest level; a node's `share` is the load on each path to it.
    """
    *earlier_levels, last_level = _bfs_levels(edges, masses, keys)
    own_share = (col("sources") / col("path_count") * col("nodes")).alias("share")
    shares = last_level.select(*keys, "source", col("node").alias("dst"), own_share)
    loads = []
    for level in reversed(earlier_levels):
        outgoing = join_outgoing_edges(level.drop(*_MASSES), edges.drop("nodes"), keys)
        flows = materialize(outgoing.join(shares, [*keys, "source", "dst"]))
        load = col("path_count") * col("share")
        loads.append(flows.select(*keys, "src", "dst", load.alias("load")))
        shares = (
            level.select(*keys, "source", col("node").alias("dst"), own_share)
            .unionByName(
                flows.select(*keys, "source", col("src").alias("dst"), "share")
            )
            .groupBy(*keys, "source", "dst")
            .agg(F.sum("share").alias("share"))
        )
    return loads


def _initial_masses(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        edges.groupBy(*keys, col("src").alias("node")).agg(
            lit(1).cast("bigint").alias("nodes"),
            least(count("source"), lit(1)).alias("sources"),
        )
    )


def _remove_bridges(
    edges: DataFrame, bridges: DataFrame, masses: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the non-bridge edges and their nodes, with the masses each `dst` or `node` represents."""
    edge_keys = [*keys, "src", "dst"]
    dst_keys = [*keys, "dst"]
    attached_masses = bridges.select(*dst_keys, *_MASSES).union(
        masses.select(*keys, "node", *_MASSES)
    )
    non_bridges = edges.select(*edge_keys).join(bridges, edge_keys, "left_anti")
    cycle_edges = materialize(
        non_bridges.join(_sum_masses(attached_masses, *dst_keys), dst_keys)
    )
    return cycle_edges, cycle_edges.select(
        *dst_keys, *_MASSES
    ).distinct().withColumnRenamed("dst", "node")


def edge_loads(edges: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Return each edge's share of the minimum-hop paths from the sources, as partial sums.

    Each key is one connected graph. An edge's `source` is null unless its `src` is a source node.
    """
    masses = _initial_masses(edges, keys)
    bridges = materialize(find_bridges(edges, masses, keys))
    pair_count = col("sources").cast("double") * col("ahead")
    bridge_loads = bridges.select(*keys, "src", "dst", pair_count.alias("load"))
    cycle_edges, cycle_masses = _remove_bridges(edges, bridges, masses, keys)
    return [bridge_loads, *cycle_loads(cycle_edges.drop("sources"), cycle_masses, keys)]


def count_pairs_over_zero_weight_edges(
    edges: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Count the ordered `pairs` with a minimum-hop path over a zero-weight edge, as partial sums.

    Each key is one connected graph with edge `weight` 0 or 1. A single zero-weight edge needs no
    search if it is a bridge; otherwise only the cycles are searched. With several zero-weight
    edges that could double-count a pair, so the entire graph is searched.
    """
    keys, edge_keys = list(keys), [*keys, "src", "dst"]
    masses = _initial_masses(edges.withColumn("source", col("src")), keys)
    zero_edges = edges.filter(col("weight") == 0).select(*edge_keys)
    single_zero_graphs = zero_edges.groupBy(*keys).count().filter(col("count") == 1)
    bridges = materialize(
        find_bridges(edges, masses, keys).join(single_zero_graphs, keys, "left_semi")
    )
    pair_count = (col("sources") * col("ahead")).alias("pairs")
    counts = [
        masses.select(*keys, lit(0).cast("bigint").alias("pairs")),
        bridges.join(zero_edges, edge_keys, "left_semi").select(*keys, pair_count),
    ]

    edges_to_search = edges.join(
        zero_edges.join(bridges, edge_keys, "left_anti"), keys, "left_semi"
    )
    cycle_edges, cycle_masses = _remove_bridges(edges_to_search, bridges, masses, keys)
    if cycle_edges.isEmpty():
        return counts
    sources = cycle_masses.select(*keys, col("node").alias("source"), "sources")
    targets = cycle_masses.select(*keys, "node", col("nodes").alias("ahead"))
    shortened = (
        paths.shortest_paths(
            edges.join(cycle_edges, edge_keys, "left_semi"), sources, keys
        )
        .filter(col("distance") < col("hops"))
        .join(sources, [*keys, "source"])
        .join(targets, [*keys, "node"])
    )
    return [*counts, shortened.select(*keys, pair_count)]
