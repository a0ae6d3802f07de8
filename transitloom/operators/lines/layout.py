"""Lay out each line along one axis, anchored at the edge with the highest betweenness.

This central edge defines the forward direction. Stations closer to its head (`dst`) are `ahead`,
and those closer to its tail (`src`) are `behind`. On an odd-length cycle, one station is neither.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from transitloom.execution import materialize
from transitloom.operators.graph.components import connected_components
from transitloom.operators.graph.search import Graphs
from transitloom.operators.lines.observations import LINE_DAY_KEYS
from transitloom.operators.lines.topology import EDGE_KEYS
from transitloom.operators.ordered import number_rows

FORWARD = "forward"
BACKWARD = "backward"
STATION = [*LINE_DAY_KEYS, "station"]

# Betweenness values within this tolerance count as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-9


def _running_time() -> Column:
    return greatest("time_s", lit(0.0))


def all_pairs_shortest_paths(graphs: Graphs) -> DataFrame:
    """Compute the minimum hops and running time between all connected stations on each line."""
    paths = graphs.shortest_paths(weight=_running_time(), with_path=True)
    return paths.filter(col("hops") > 0).select(
        *LINE_DAY_KEYS,
        col("source").alias("src"),
        col("node").alias("dst"),
        "hops",
        "path_count",
        "path",
        col("distance").alias("travel_s"),
    )


def edge_betweenness(graphs: Graphs) -> DataFrame:
    """Compute unweighted edge betweenness, normalized by the number of ordered station pairs."""
    station_counts = (
        graphs.degrees().groupBy(*LINE_DAY_KEYS).agg(count("*").alias("stations"))
    )
    pair_count = col("stations") * (col("stations") - 1)
    loads = graphs.edge_loads().join(station_counts, LINE_DAY_KEYS)
    return loads.select(
        *EDGE_KEYS, (col("load") / pair_count).alias("betweenness"), "stations"
    )


class LineAxes:
    """Station positions, order and branches, derived from each line's central edge."""

    def __init__(self, graphs: Graphs):
        self._graphs = graphs

    @cached_property
    def _central(self) -> DataFrame:
        max_betweenness = F.max("betweenness").over(Window.partitionBy(*LINE_DAY_KEYS))
        return materialize(
            edge_betweenness(self._graphs)
            .withColumn("ties", col("betweenness") >= max_betweenness - _TIE_TOLERANCE)
            .filter("ties")
            .groupBy(*LINE_DAY_KEYS)
            .agg(F.min(struct("src", "dst", "betweenness", "stations")).alias("edge"))
            .select(*LINE_DAY_KEYS, "edge.*")
        )

    @cached_property
    def _stations(self) -> DataFrame:
        """The stations connected to the central edge, with hop counts from both endpoints."""
        endpoints = self._central.select(
            *LINE_DAY_KEYS, posexplode(array("src", "dst")).alias("end", "source")
        )
        from_tail = col("from_tail")
        from_head = col("from_head")
        return materialize(
            self._graphs.shortest_paths(endpoints, _running_time())
            .join(endpoints, [*LINE_DAY_KEYS, "source"])
            .groupBy(*LINE_DAY_KEYS, col("node").alias("station"))
            .agg(
                min_by("hops", "end").alias("from_tail"),
                max_by("hops", "end").alias("from_head"),
                min_by("distance", "end").alias("travel_s"),
            )
            .withColumns(
                {"ahead": from_head < from_tail, "behind": from_tail < from_head}
            )
        )

    def central_edges(self) -> DataFrame:
        """Return each central edge with the count of pairs whose shortest paths cross it forward."""
        central_flags = self._central.select(*EDGE_KEYS, lit(True).alias("is_central"))
        flagged_graphs = Graphs(
            self._graphs.edges.join(central_flags, EDGE_KEYS, "left"), LINE_DAY_KEYS
        )
        pair_counts = flagged_graphs.pairs_through(col("is_central"))
        return self._central.join(
            pair_counts.withColumnRenamed("pairs", "forward_pairs"), LINE_DAY_KEYS
        )

    def positions(self) -> DataFrame:
        """Return the `side` and signed running time (`position_s`) of each reachable station."""
        is_ahead = col("ahead")
        travel_s = col("travel_s")
        return self._stations.select(
            *STATION,
            when(is_ahead, FORWARD).otherwise(BACKWARD).alias("side"),
            when(is_ahead, travel_s).otherwise(0 - travel_s).alias("position_s"),
        )

    def layout(self) -> DataFrame:
        """Return all stations with their positions, null if disconnected from the central edge."""
        stations = self._graphs.degrees().select(
            *LINE_DAY_KEYS, col("node").alias("station")
        )
        return stations.join(self.positions(), STATION, "left")

    def station_order(self) -> DataFrame:
        """Number the stations in the forward direction, keeping each unbranched chain contiguous.

        Every forward edge increases the level by one, so sorting the chains by their minimum level
        gives a topological order.
        """
        from_tail = col("from_tail")
        level = when(col("ahead"), from_tail).when(col("behind"), -from_tail)
        levels = self._stations.select(*STATION, level.alias("level")).dropna()
        forward_edges = (
            self._graphs.edges.join(
                levels.toDF(*LINE_DAY_KEYS, "src", "low"), [*LINE_DAY_KEYS, "src"]
            )
            .join(levels.toDF(*LINE_DAY_KEYS, "dst", "high"), [*LINE_DAY_KEYS, "dst"])
            .filter(col("high") == col("low") + 1)
        )
        out_degree, in_degree = (
            count("*").over(Window.partitionBy(*LINE_DAY_KEYS, endpoint))
            for endpoint in ("src", "dst")
        )
        chain_edges = forward_edges.withColumn(
            "sole", (out_degree == 1) & (in_degree == 1)
        ).filter("sole")
        self_loops = levels.select(*STATION, "station").toDF(*EDGE_KEYS)
        chains = (
            connected_components(
                chain_edges.select(*EDGE_KEYS).unionByName(self_loops), LINE_DAY_KEYS
            )
            .withColumnRenamed("node", "station")
            .join(levels, STATION)
            .withColumn(
                "lowest",
                F.min("level").over(Window.partitionBy(*LINE_DAY_KEYS, "component")),
            )
        )
        numbered = number_rows(
            chains, LINE_DAY_KEYS, ["lowest", "component", "level"], "station_no"
        )
        return numbered.select(*STATION, col("station_no").cast("int"))

    def branches(self) -> DataFrame:
        """Map each station and side to its terminus, where exactly one is reachable on that side."""
        from_tail = col("from_tail")
        from_head = col("from_head")
        leaf_nodes = self._graphs.degrees().filter(col("degree") == 1)
        leaf_nodes = leaf_nodes.select(*LINE_DAY_KEYS, col("node").alias("source"))
        termini = (
            self._stations.select(
                *LINE_DAY_KEYS,
                col("station").alias("source"),
                when(col("ahead"), FORWARD).when(col("behind"), BACKWARD).alias("side"),
                least(from_tail, from_head).alias("depth"),
            )
            .dropna()
            .join(leaf_nodes, leaf_nodes.columns, "left_semi")
        )

        is_forward = col("side") == FORWARD
        hops = col("hops")
        depth = col("depth")
        is_after_central_edge = (
            when(is_forward, from_head).otherwise(from_tail) + hops == depth
        )
        is_before_central_edge = (
            when(is_forward, from_tail).otherwise(from_head) + 1 + depth == hops
        )
        return (
            self._graphs.shortest_paths(leaf_nodes)
            .withColumnRenamed("node", "station")
            .join(termini, leaf_nodes.columns)
            .join(self._stations, STATION)
            .filter(is_after_central_edge | is_before_central_edge)
            .groupBy(*LINE_DAY_KEYS, "side", "station")
            .agg(when(count("*") == 1, F.min("source")).alias("endpoint"))
            .filter(col("endpoint").isNotNull())
        )
