"""Build and analyse the station graph of each dataset's current timetable."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    pmod,
    xxhash64,
)

from transitloom.execution import run_concurrently, materialize
from transitloom.operators.graph.components import connected_components, to_undirected
from transitloom.operators.graph.search import Graphs
from transitloom.operators.rows import with_group_totals
from transitloom.operators.timetable.snapshots import (
    deduplicate_by_id,
    get_latest_snapshots,
)
from transitloom.operators.timetable.stop_times import trip_window
from transitloom.sources.gtfs import SNAPSHOT_KEYS, Feed

BETWEENNESS_MAX_ERROR = 0.03
BETWEENNESS_CONFIDENCE = 0.9998


def build_network_edges(feed: Feed) -> DataFrame:
    """Build edges (`slug`, `src`, `dst`) between consecutive stations in the latest snapshots.

    Stops are mapped to their parent station if they have one. Each trip's last station gets a
    self-loop so that isolated nodes are preserved. The result is materialized.
    """
    latest_feed = feed.only(get_latest_snapshots(feed.stop_times))
    next_stop_id = coalesce(lead("stop_id").over(trip_window()), "stop_id")
    edges = (
        latest_feed.stop_times.dropna(subset=["trip_id", "stop_id"])
        .select(*SNAPSHOT_KEYS, col("stop_id").alias("src"), next_stop_id.alias("dst"))
        .distinct()
    )
    parents = deduplicate_by_id(latest_feed.stops, "stop_id", "parent_station")
    for endpoint in ("src", "dst"):
        edges = edges.join(
            parents.withColumnRenamed("stop_id", endpoint),
            [*SNAPSHOT_KEYS, endpoint],
            "left",
        )
        edges = edges.withColumn(endpoint, coalesce("parent_station", endpoint)).drop(
            "parent_station"
        )
    return materialize(to_undirected(edges, ["slug"]))


def _compute_node_degrees(edges: DataFrame) -> DataFrame:
    degree = count_if(col("src") != col("dst"))
    endpoints = edges.select("*", explode(array("src", "dst")).alias("node"))
    return endpoints.groupBy("slug", "node").agg(degree.alias("degree"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's connected component, component size and degree."""
    return connected_components(edges, ["slug"]).join(
        _compute_node_degrees(edges), ["slug", "node"]
    )


def compute_source_sample_size(max_error: float, confidence: float) -> float:
    """Return the number of source nodes to sample for a per-edge `max_error` at `confidence`.

    The bound follows from Bernstein's inequality: one source's contribution to an edge lies in
    [0, 1] with a variance of at most about 1/16. Zero error or full confidence requires every
    node, so the result is infinite in those cases.
    """
    if max_error < 0 or not 0 < confidence <= 1:
        raise ValueError(
            "The error can't be negative, and the confidence is a probability."
        )
    if max_error == 0 or confidence == 1:
        return math.inf
    return 2 * (1 / 16 + max_error / 3) * math.log(2 / (1 - confidence)) / max_error**2


def estimate_edge_betweenness(
    edges: DataFrame,
    max_error: float = BETWEENNESS_MAX_ERROR,
    confidence: float = BETWEENNESS_CONFIDENCE,
) -> DataFrame:
    """Estimate normalized edge betweenness centrality within `max_error` at `confidence`.

    Shortest paths to every node are computed from a random sample of sources, sized to meet those
    bounds. A `max_error` of 0 uses every node as a source and gives the exact result.
    """
    sample_size = compute_source_sample_size(max_error, confidence)
    non_loop_edges = edges.filter(col("src") != col("dst"))
    bidirectional_edges = non_loop_edges.union(
        non_loop_edges.select("slug", "dst", "src")
    )

    def sample_sources() -> DataFrame:
        nodes = with_group_totals(
            _compute_node_degrees(edges), ["slug"], count("*").alias("nodes")
        )
        sampled_nodes = nodes.filter(
            pmod(xxhash64("slug", "node"), "nodes") < sample_size
        )
        return materialize(sampled_nodes.withColumnRenamed("node", "source"))

    graphs, sources = run_concurrently(
        edges.sparkSession,
        lambda: Graphs(bidirectional_edges, ["slug"]),
        sample_sources,
    )
    source_counts = materialize(
        sources.groupBy("slug", "nodes").agg(count("*").alias("sources"))
    )
    return (
        graphs.edge_loads(sources)
        .join(source_counts, "slug")
        .groupBy(
            "slug",
            least("src", "dst").alias("node_a"),
            greatest("src", "dst").alias("node_b"),
            "nodes",
        )
        .agg(
            F.sum(col("load") / col("sources") / (col("nodes") - 1)).alias(
                "betweenness"
            )
        )
    )
