"""Orchestration of the line analysis steps."""

from functools import cached_property

from pyspark.sql import DataFrame

from transitloom.execution import materialize
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.graph.search import Graphs
from transitloom.operators.lines.layout import LineAxes
from transitloom.operators.lines.observations import (
    LINE_DAY_KEYS,
    observed_calls,
    with_visit_flags,
)
from transitloom.operators.lines.topology import line_edges, build_line_graph


class LineAnalysis:
    """Derive each line's daily layout from stored calls. Each step runs on first access."""

    def __init__(
        self,
        daily_calls: DataFrame,
        stop_points: DataFrame,
        network: Network = DEFAULT_NETWORK,
    ):
        self._observed = observed_calls(daily_calls, stop_points, network)
        self._manual_links = network.manual_links

    @cached_property
    def calls(self) -> DataFrame:
        """Calls with visit flags, materialized so downstream steps don't re-read or re-sort them."""
        unused_cols = ["stop_ref", "mean_time", "aim_arr_time", "aim_dep_time"]
        return materialize(with_visit_flags(self._observed.drop(*unused_cols)))

    @cached_property
    def edges(self) -> DataFrame:
        """The observed pairs of adjacent stations."""
        return line_edges(self.calls)

    @cached_property
    def two_way_edges(self) -> DataFrame:
        """The observed edges and manual links, in both directions."""
        return build_line_graph(self.edges, self._manual_links)

    @cached_property
    def graphs(self) -> Graphs:
        """One searchable graph per line and day, built from the two-way edges."""
        return Graphs(self.two_way_edges, LINE_DAY_KEYS)

    @cached_property
    def axes(self) -> LineAxes:
        """The positions, order and branches of the stations."""
        return LineAxes(self.graphs)
