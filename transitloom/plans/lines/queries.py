"""Queries on line topology and observed journeys."""

from pyspark.sql import DataFrame, SparkSession

from transitloom.execution import new_scratch_path
from transitloom.jobs import analyses
from transitloom.operators.lines import layout, observations, sections, series, topology
from transitloom.operators.lines.analysis import LineAnalysis
from transitloom.operators.live import disruptions
from transitloom.sources.tables import read_table, read_tables


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "daily_calls", "stop_points")


def _build_line_analysis(spark: SparkSession, data_dir: str) -> LineAnalysis:
    return LineAnalysis(*_read_inputs(spark, data_dir))


def observed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored calls in journey order, with missing times filled and station names added."""
    return observations.observed_calls(*_read_inputs(spark, data_dir))


def observed_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed journey as arrays of stations and times, with its loops and duration."""
    return observations.observed_journeys(observed_calls(spark, data_dir))


def line_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's adjacent stations with median running times, excluding express edges."""
    return _build_line_analysis(spark, data_dir).edges


def line_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each line's bidirectional graph from observed, reversed and manual edges."""
    return _build_line_analysis(spark, data_dir).two_way_edges


def line_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each line's daily graph to reveal disconnected sections."""
    analysis = _build_line_analysis(spark, data_dir)
    return topology.line_components(analysis.calls, analysis.two_way_edges)


def topology_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges added to or removed from each line between consecutive observed days."""
    return topology.topology_changes(line_edges(spark, data_dir))


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile running times between stations across all days."""
    return topology.approx_segment_times(
        observations.with_visit_flags(observed_calls(spark, data_dir))
    )


def line_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths per line and day, by hop count and by running time."""
    return layout.all_pairs_shortest_paths(_build_line_analysis(spark, data_dir).graphs)


def line_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge betweenness: the fraction of a line's shortest paths that use each edge."""
    return layout.edge_betweenness(_build_line_analysis(spark, data_dir).graphs).drop(
        "stations"
    )


def line_central_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's most central edge, which sets its layout origin and forward direction."""
    return _build_line_analysis(spark, data_dir).axes.central_edges()


def line_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position each line's stations on one axis by signed running time from its central station."""
    return _build_line_analysis(spark, data_dir).axes.layout()


def line_station_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each line's stations in the forward direction, keeping branches contiguous."""
    return _build_line_analysis(spark, data_dir).axes.station_order()


def endpoint_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminus with its side of the line and the stations exclusive to its branch."""
    return _build_line_analysis(spark, data_dir).axes.branches()


def classify_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each observed journey by direction and destination branch."""
    analysis = _build_line_analysis(spark, data_dir)
    return series.classify_journeys(analysis.calls, analysis.axes)


def line_time_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's time-distance series, with its direction and branch."""
    return analyses.export_time_distance(
        *_read_inputs(spark, data_dir), new_scratch_path(spark, "series")
    )


def corridor_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered path between the two stations farthest apart on each line."""
    graphs = _build_line_analysis(spark, data_dir).graphs
    return series.corridor_path(graphs, series.farthest_stations(graphs))


def corridor_direction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journey arrivals and departures on each line's longest corridor, with direction."""
    return analyses.corridor_directions(*_read_inputs(spark, data_dir))


def disrupted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stations within each disruption's sections, using that day's line graph."""
    disruption_records = disruptions.flatten_disruptions(
        read_table(spark, data_dir, "live_responses")
    )
    daily_disruptions = disruptions.newest_disruptions(
        disruptions.daily_observations(disruption_records)
    )
    return sections.disrupted_stations(
        daily_disruptions, _build_line_analysis(spark, data_dir).graphs
    )
