"""Tests that graphs over the task limit contract in few iterations and only their cycles are searched."""

import math
from collections import Counter
from itertools import combinations, pairwise
from unittest import mock

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, sequence

from tests.support import graph_model
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.test_graphs import expected_paths, make_graphs
from transitloom.operators.graph import diameter, loads
from transitloom.operators.graph.frontier import StepResults

MESH = ["".join(pair) for pair in combinations("abcd", 2)]
PRISM = [
    "AB",
    "BC",
    "CD",
    "DE",
    "EA",
    "FG",
    "GH",
    "HI",
    "IJ",
    "JF",
    "AF",
    "BG",
    "CH",
    "DI",
    "EJ",
]
RING = ["pq", "qr", "rs", "sp"]
DETOUR = ["Ax", "xy", "yH"]
BRIDGES = ["ae", "ef", "fg", "fh", "bi", "ip", "rt", "Az"]
TOPOLOGIES = {
    "meshes, a ring and trees": [*MESH, *PRISM, *DETOUR, *RING, *BRIDGES, "gg"]
}


def test_200_node_chain_takes_logarithmic_number_of_steps(spark):
    chain = {"chain": list(pairwise(f"{index:03}" for index in range(200)))}
    with mock.patch.object(
        StepResults, "add", autospec=True, side_effect=StepResults.add
    ) as add_spy:
        paths = make_graphs(spark, 0, chain).shortest_paths(
            weight=lit(2), with_path=True
        )
    assert add_spy.call_count <= 2 * math.log2(200) + 1

    source = col("source").cast("int")
    node = col("node").cast("int")
    is_correct = (
        (col("path").cast("array<int>") == sequence(source, node))
        & (col("hops") == F.abs(source - node))
        & (col("distance") == 2 * col("hops"))
        & (col("path_count") == 1)
    )
    assert paths.agg(count("*"), count_if(is_correct)).first() == (200**2, 200**2)


def test_shortest_paths_through_meshed_core(spark):
    paths = make_graphs(spark, 0, TOPOLOGIES).shortest_paths(
        weight=col("time"), with_path=True
    )
    assert_same_rows(collect_rows(paths), expected_paths(TOPOLOGIES))


def test_edge_loads_searches_only_cycle_edges(spark):
    with mock.patch.object(loads, "cycle_loads", wraps=loads.cycle_loads) as search_spy:
        actual_df = make_graphs(spark, 0, TOPOLOGIES).edge_loads()
    searched_edges = collect_sorted_values(
        search_spy.call_args.args[0].filter("src < dst"), "src", "dst"
    )
    assert searched_edges == sorted(
        tuple(sorted(edge)) for edge in [*MESH, *PRISM, *DETOUR, *RING]
    )

    [edges] = TOPOLOGIES.values()
    adjacency = graph_model.build_adjacency(edges)
    expected = graph_model.edge_loads(adjacency, adjacency)
    assert_same_rows(
        collect_rows(actual_df.drop("graph").filter("src != dst OR load > 0")),
        [
            {"src": src, "dst": dst, "load": load}
            for (src, dst), load in expected.items()
        ],
    )


def test_farthest_pairs_are_exact_and_need_few_searches_outside_rings(spark):
    topologies = {
        "chain with its least name inside": list(pairwise("zmnopqaBCDEFGHIJKLy")),
        "tied arms": [
            edge
            for branch in ("amnz", "aopy", "aqrx", "as")
            for edge in pairwise(branch)
        ],
        "ring": RING,
        "two pieces": ["ab", "xy", "yz", "zz"],
    }
    with mock.patch.object(
        diameter.paths, "ways_from", wraps=diameter.paths.ways_from
    ) as search_spy:
        actual_df = make_graphs(spark, 0, topologies).farthest_pairs()

    pairs = expected_paths(topologies)
    ranked = sorted(
        (-pair["hops"], pair["source"], pair["node"], pair["graph"]) for pair in pairs
    )
    expected = {
        graph: (graph, source, node, -hops)
        for hops, source, node, graph in reversed(ranked)
    }
    assert collect_sorted_values(
        actual_df, "graph", "source", "node", "hops"
    ) == sorted(expected.values())

    searched_graphs = [
        row["graph"]
        for call in search_spy.call_args_list
        for row in collect_rows(call.args[1])
    ]
    assert searched_graphs.count("chain with its least name inside") <= 7


def test_pairs_through_marked_edges_searches_only_cycles(spark):
    all_edges = [*MESH, *RING, "ae", "ef", "bp", "rt"]
    marked_edges = {
        "bridge": ["bp"],
        "mesh": ["ab"],
        "ring": ["pq"],
        "two": ["fe", "ea"],
        "none": [],
    }
    marked_keys = [
        f"{graph} {edge}" for graph, edges in marked_edges.items() for edge in edges
    ]
    is_marked = concat("graph", lit(" "), "src", "dst").isin(marked_keys)
    with mock.patch.object(
        loads.paths, "ways_from", wraps=loads.paths.ways_from
    ) as search_spy:
        actual_df = make_graphs(
            spark, 0, dict.fromkeys(marked_edges, all_edges)
        ).pairs_through(is_marked)

    adjacency = graph_model.build_adjacency(all_edges)
    edges_per_pair = [
        {"".join(edge) for path in paths for edge in pairwise(path)}
        for source in adjacency
        for paths in graph_model.shortest_paths_from(adjacency, source).values()
    ]
    expected = {
        name: sum(bool(edges & {*marked_edges[name]}) for edges in edges_per_pair)
        for name in marked_edges
    }
    assert dict(collect_sorted_values(actual_df, "graph", "pairs")) == expected

    search_counts = Counter(
        row["graph"] for row in collect_rows(search_spy.call_args.args[1])
    )
    assert search_counts == {"mesh": 8, "ring": 8, "two": len(adjacency)}
