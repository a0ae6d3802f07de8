"""Shortest paths and betweenness for any number of graphs of any size.

Large graphs are split into connected components, and the work is partitioned into (component,
source batch) pairs. Each task searches a subset of these pairs. A component with too many edges
for one task is contracted and searched with joins instead, which gives the same results.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
)

from transitloom.execution import materialize
from transitloom.operators.graph import diameter, kernels, loads, paths
from transitloom.operators.graph.components import connected_components
from transitloom.operators.graph.tasks import rows_per_task, run_kernel
from transitloom.operators.rows import (
    collect_sorted_structs,
    collect_sorted_set,
    split_by_group_size,
    union_all,
)

# Graphs with at most this many edges aren't worth splitting into connected components.
_WHOLE_GRAPH_EDGES = 5000

# Target work per batch (sources * edges), and the minimum sources to amortize copying the edges.
_BLOCK_WORK = 4_000_000
_MIN_BLOCK_SOURCES = 64


class Graphs:
    """Graphs identified by `keys`, given as distinct edges (`src`, `dst`) in both directions.

    A method's `sources` argument is a DataFrame with the key columns and `source`. Sources that
    aren't in the graph are ignored. If `sources` is omitted, every node is used as a source.
    """

    def __init__(
        self, edges: DataFrame, keys: Sequence[str], task_rows: int | None = None
    ):
        task_rows = rows_per_task(edges.sparkSession, task_rows)
        self.keys = list(keys)
        self.edges = materialize(edges)
        small_graphs, large_graphs = split_by_group_size(
            self.edges, keys, min(_WHOLE_GRAPH_EDGES, task_rows)
        )
        self._small = small_graphs.withColumn("piece", lit(""))
        self._large = None
        if large_graphs is not None:
            nodes = connected_components(large_graphs, keys).select(
                *keys, "node", "component"
            )
            component_edges = materialize(
                large_graphs.join(nodes.toDF(*keys, "src", "piece"), [*keys, "src"])
            )
            small_components, self._large = split_by_group_size(
                component_edges, [*keys, "piece"], task_rows
            )
            self._small = self._small.unionByName(small_components)

    def degrees(self) -> DataFrame:
        """Return one row per `node`, with its neighbour count as `degree`."""
        nodes = self.edges.groupBy(*self.keys, col("src").alias("node"))
        return nodes.agg(count("*").alias("degree"))

    def shortest_paths(
        self,
        sources: DataFrame | None = None,
        weight: Column | None = None,
        with_path: bool = False,
    ) -> DataFrame:
        """Return one row per `source` and reachable `node`, including the source itself.

        `hops` is the minimum number of edges between them, `path_count` is the exact number of
        minimum-hop paths (null on 64-bit overflow), and `path` is the lexicographically smallest of
        those paths. `distance` is the minimum total `weight`; weights must be non-negative.
        """
        edge_cols = ["src", "dst"]
        output_ddl = "source string, node string, hops int, path_count bigint"
        if weight is not None:
            edge_cols.append(weight.cast("double").alias("weight"))
            output_ddl += ", distance double"
        if with_path:
            output_ddl += ", path array<string>"

        kernel = partial(kernels.shortest_paths, with_path=with_path)
        kernel_paths = self._in_tasks(kernel, output_ddl, sources, edge_cols)
        if self._large is None:
            return kernel_paths
        edges = self._large.select(*self.keys, *edge_cols)
        large_sources = self._large_sources(sources)
        return kernel_paths.unionByName(
            paths.shortest_paths(edges, large_sources, self.keys, with_path)
        )

    def farthest_pairs(self) -> DataFrame:
        """Return each graph's (`source`, `node`) pair with the most `hops`, breaking ties by name.

        Each task returns only the farthest pair for its source batch. Components too large for one
        task are searched only from the nodes that can't be pruned by bounds.
        """
        edge_cols = ["src", "dst"]
        output_ddl = "source string, node string, hops int"
        pairs = [self._in_tasks(kernels.farthest_pairs, output_ddl, None, edge_cols)]
        if self._large is not None:
            pairs.append(diameter.farthest_pairs(self._large, [*self.keys, "piece"]))
        return diameter.select_farthest_pair(union_all(pairs), self.keys)

    def pairs_through(self, is_marked: Column) -> DataFrame:
        """Count each graph's ordered node `pairs` with a minimum-hop path through a marked edge.

        Each task returns only the count for its source batch. In components too large for one
        task, subgraphs attached by a bridge are counted without being searched.
        """
        # With marked edges at zero weight, a pair's distance drops iff a shortest path uses one.
        edge_cols = ["src", "dst", when(is_marked, 0.0).otherwise(1.0).alias("weight")]
        counts = [
            self._in_tasks(kernels.shortened_pairs, "pairs bigint", None, edge_cols)
        ]
        if self._large is not None:
            component_keys = [*self.keys, "piece"]
            counts += loads.count_pairs_over_zero_weight_edges(
                self._large.select(*component_keys, *edge_cols), component_keys
            )
        return union_all(counts).groupBy(*self.keys).agg(F.sum("pairs").alias("pairs"))

    def edge_loads(self, sources: DataFrame | None = None) -> DataFrame:
        """Sum each edge's share of minimum-hop paths from the sources to all targets as `load`."""
        edge_cols = ["src", "dst"]
        output_ddl = "src string, dst string, load double"
        partial_loads = [
            self.edges.select(*self.keys, *edge_cols, lit(0.0).alias("load")),
            self._in_tasks(kernels.edge_loads, output_ddl, sources, edge_cols),
        ]
        if self._large is not None:
            marked_edges = self._mark_sources(self._large, sources)
            partial_loads += loads.edge_loads(marked_edges, [*self.keys, "piece"])
        return (
            union_all(partial_loads)
            .groupBy(*self.keys, *edge_cols)
            .agg(F.sum("load").alias("load"))
        )

    def _mark_sources(self, edges: DataFrame, sources: DataFrame | None) -> DataFrame:
        """Add a `source` column: the edge's `src` if it is a source node, otherwise null."""
        if sources is None:
            return edges.withColumn("source", col("src"))
        source_lookup = (
            sources.select(*self.keys, "source")
            .distinct()
            .withColumn("src", col("source"))
        )
        return edges.join(source_lookup, [*self.keys, "src"], "left")

    def _large_sources(self, sources: DataFrame | None) -> DataFrame:
        marked_edges = self._mark_sources(self._large, sources)
        return marked_edges.select(*self.keys, "source").dropna().distinct()

    def _in_tasks(
        self,
        kernel: Callable,
        output_ddl: str,
        sources: DataFrame | None,
        edge_cols: list[Column | str],
    ) -> DataFrame:
        """Run the kernel on the `edges` of each small component, once per batch of `sources`."""
        source_struct = when(col("source").isNotNull(), struct("source"))
        batch_size = greatest(
            _BLOCK_WORK / size("edges"), lit(_MIN_BLOCK_SOURCES)
        ).cast("int")
        batches = (
            self._mark_sources(self._small, sources)
            .groupBy(*self.keys, "piece")
            .agg(
                collect_sorted_structs(*edge_cols).alias("edges"),
                collect_sorted_set(source_struct).alias("sources"),
            )
            .filter(size("sources") > 0)
            .withColumn("first", explode(sequence(lit(1), size("sources"), batch_size)))
            .select(
                *self.keys,
                "edges",
                F.slice("sources", "first", batch_size).alias("sources"),
            )
        )
        return run_kernel(batches, self.keys, kernel, output_ddl, split_by=["sources"])
