"""Tests that task-local and join-based graph operators return the same, correct results."""

import datetime
import random
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from tests.support import graph_model
from tests.support.builders import line_ref, stop_ref, utc, write_data
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from transitloom.execution import run_concurrently
from transitloom.operators.graph import kernels, search
from transitloom.operators.graph.components import connected_components
from transitloom.operators.graph.search import Graphs
from transitloom.operators.graph.tasks import TASK_ROWS_SETTING
from transitloom.operators.timetable.routing import compute_earliest_arrivals
from transitloom.plans.index import queries
from transitloom.sources.tables import read_feed

TOPOLOGIES = {
    "pair": ["ab"],
    "diamonds": ["ab", "aB", "bd", "Bd", "dé", "dz", "ég", "zg", "xy"],
    "ring with a tail": ["ab", "bc", "cd", "de", "ea", "ef"],
}

# Per-task row limits that fit all graphs, only the pair, and no graph, respectively.
TASK_LIMITS = [1000, 2, 0]


def weight(src: str, dst: str) -> float:
    return float(random.Random(src + dst).choice([0, 1, 2, 30]))


def reference_shortest_distances(
    adjacency: dict[str, set[str]], source: str
) -> dict[str, float]:
    dist = dict.fromkeys(adjacency, float("inf")) | {source: 0.0}
    for _ in adjacency:
        for node, neighbours in adjacency.items():
            dist[node] = min(
                dist[node], *(dist[other] + weight(other, node) for other in neighbours)
            )
    return dist


def make_graphs(spark, task_rows: int, topologies: dict = TOPOLOGIES) -> Graphs:
    rows = [
        (name, *endpoints, weight(*endpoints))
        for name, edges in topologies.items()
        for edge in edges
        for endpoints in {edge, edge[::-1]}
    ]
    schema = "graph string, src string, dst string, time double"
    return Graphs(spark.createDataFrame(rows, schema).coalesce(1), ["graph"], task_rows)


def expected_paths(topologies: dict = TOPOLOGIES):
    for name, edges in topologies.items():
        adjacency = graph_model.build_adjacency(edges)
        for source in adjacency:
            for node, paths in graph_model.shortest_paths_from(
                adjacency, source
            ).items():
                yield {
                    "graph": name,
                    "source": source,
                    "node": node,
                    "hops": len(paths[0]) - 1,
                    "path_count": len(paths),
                    "path": min(paths),
                    "distance": reference_shortest_distances(adjacency, source)[node],
                }


@pytest.mark.parametrize("task_rows", TASK_LIMITS)
def test_shortest_paths(spark, task_rows):
    paths = make_graphs(spark, task_rows).shortest_paths(
        weight=col("time"), with_path=True
    )
    assert_same_rows(collect_rows(paths), expected_paths())


def test_shortest_paths_with_small_block_and_chunk_sizes(spark, monkeypatch):
    monkeypatch.setattr(search, "_BLOCK_WORK", 60)
    monkeypatch.setattr(search, "_MIN_BLOCK_SOURCES", 1)
    monkeypatch.setattr(kernels, "_PORTION", 20)
    paths = make_graphs(spark, 1000).shortest_paths(weight=col("time"), with_path=True)
    assert_same_rows(collect_rows(paths), expected_paths())


@pytest.mark.parametrize("task_rows", TASK_LIMITS)
def test_edge_loads_from_selected_sources(spark, task_rows):
    source_rows = [
        (name, source)
        for name in TOPOLOGIES
        for source in ("a", "a", "b", "not a node")
    ]
    sources = spark.createDataFrame(
        source_rows, "graph string, source string"
    ).coalesce(1)
    expected = []
    for name, edges in TOPOLOGIES.items():
        adjacency = graph_model.build_adjacency(edges)
        loads = graph_model.edge_loads(adjacency, "ab")
        expected += [
            {"graph": name, "src": src, "dst": dst, "load": float(loads[src, dst])}
            for src in adjacency
            for dst in adjacency[src]
        ]
    assert_same_rows(
        collect_rows(make_graphs(spark, task_rows).edge_loads(sources)), expected
    )


@pytest.mark.parametrize(
    ("keys", "task_rows"), [(["graph"], 10_000), (["graph"], 50), ([], None)]
)
def test_connected_components_of_chain_star_and_isolated_node(
    spark, capsys, keys, task_rows
):
    chain = random.Random(3).sample([f"c{index}" for index in range(300)], 300)
    star = ["hub", *(f"s{index}" for index in range(200))]
    edges = [
        *pairwise(chain),
        *((leaf, "hub") for leaf in star),
        ("alone", "alone"),
    ] * 2
    edges_df = spark.createDataFrame(edges, ["src", "dst"]).withColumn(
        "graph", lit("one")
    )
    components = connected_components(edges_df, keys, task_rows)
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, ["alone"])
        for node in nodes
    ]
    assert collect_sorted_values(
        components, "node", "component", "component_size"
    ) == sorted(expected)
    components.explain()
    assert keys or "collect_list" not in capsys.readouterr().out


def test_join_based_routing_matches_task_local_routing(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    day = datetime.date(2025, 3, 28)
    origins = feed.stops.select("slug", col("stop_id").alias("origin_stop_id")).dropna()
    task_local_rows = collect_rows(
        compute_earliest_arrivals(feed, day, 7 * 3600, origins)
    )
    assert any(row["arrival_s"] > 7 * 3600 for row in task_local_rows)
    assert_same_rows(
        collect_rows(compute_earliest_arrivals(feed, day, 7 * 3600, origins, 0)),
        task_local_rows,
    )


def write_line_data(directory, stop_patterns: list[list[str]]) -> str:
    calls = [
        {
            "file_date": datetime.date(2025, 3, 31),
            "line_ref": line_ref("X"),
            "journey_ref": str(journey_index),
            "stop_ref": stop_ref(station),
            "exp_dep_time": utc("2025-03-31T08:00")
            + datetime.timedelta(minutes=stop_index),
        }
        for journey_index, stop_pattern in enumerate(stop_patterns)
        for stop_index, station in enumerate(stop_pattern)
    ]
    stations = {station for stop_pattern in stop_patterns for station in stop_pattern}
    stop_points = [{"arrid": station, "arrname": station} for station in stations]
    return write_data(directory, daily_calls=calls, stop_points=stop_points)


def test_path_counts_are_exact_up_to_64_bits(spark, tmp_path):
    stop_patterns = [
        [f"{n}", f"{n}{branch}", f"{n + 1}"] for n in range(41) for branch in "abc"
    ]
    paths = queries()["line_shortest_paths"](
        spark, write_line_data(tmp_path, stop_patterns)
    )
    counts = dict(paths.filter("src = '0'").select("dst", "path_count").collect())
    assert [counts[dst] for dst in ("36", "39", "40", "41")] == [
        3**36,
        3**39,
        None,
        None,
    ]


def test_high_degree_node_avoids_quadratic_cost(spark, tmp_path):
    stop_patterns = [
        *([f"in {n}", "hub", f"out {n}"] for n in range(20_000)),
        ["in 0", "out 0"],
    ]
    assert (
        queries()["line_edges"](spark, write_line_data(tmp_path, stop_patterns)).count()
        == 40_000
    )


def test_line_queries_match_in_task_local_and_join_based_modes(spark, tmp_path):
    chain = [f"{n:02}" for n in range(14)]
    data_dir = write_line_data(
        tmp_path, [chain, ["03", "bypass", "05"], ["09", "spur"]]
    )
    join_session = spark.newSession()
    join_session.conf.set(TASK_ROWS_SETTING, 0)

    def assert_results_match(name: str) -> None:
        assert_same_rows(
            *(
                collect_rows(queries()[name](session, data_dir))
                for session in (spark, join_session)
            )
        )

    query_names = [
        "line_shortest_paths",
        "line_central_edge",
        "line_layout",
        "corridor_path",
    ]
    run_concurrently(
        spark, *(partial(assert_results_match, name) for name in query_names)
    )
