"""Infer station adjacency for each line and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    count,
    inline,
    lag,
    lead,
    lit,
    median,
    percentile_approx,
    size,
    struct,
    when,
)

from transitloom.execution import materialize
from transitloom.network import ManualLink
from transitloom.operators.graph.components import connected_components, to_undirected
from transitloom.operators.lines.observations import LINE_DAY_KEYS
from transitloom.operators.rows import keep_max_by_key

EDGE_KEYS = [*LINE_DAY_KEYS, "src", "dst"]

# Edge origins in increasing order of precedence; a later origin overrides an earlier one.
EDGE_ORIGINS = ["mirrored", "observed", "manual"]

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _observed_segments(visits: DataFrame) -> DataFrame:
    segments = visits.filter(col("next_station").isNotNull())
    return segments.withColumnsRenamed({"station": "src", "next_station": "dst"})


def line_edges(visits: DataFrame) -> DataFrame:
    """Return pairs of adjacent stations, with the median running time between them.

    Consecutive stations in one journey aren't adjacent if another journey stops between them.
    Only consecutively observed pairs are checked, once per distinct stop pattern (`course`), by
    joining on the lower-degree endpoint first. This avoids work that is quadratic in either
    journey length or hub degree.
    """
    out_degree, in_degree = (
        count("*").over(Window.partitionBy(*LINE_DAY_KEYS, endpoint))
        for endpoint in ("src", "dst")
    )
    candidate_edges = materialize(
        _observed_segments(visits)
        .groupBy(*EDGE_KEYS)
        .agg(count("*").alias("observations"), median("run_s").alias("time_s"))
        .withColumn("heading", when(out_degree <= in_degree, 1).otherwise(-1))
    )
    probe_from_src = col("heading") > 0
    src = col("src")
    dst = col("dst")
    probes = candidate_edges.withColumns(
        {
            "station": when(probe_from_src, src).otherwise(dst),
            "other": when(probe_from_src, dst).otherwise(src),
        }
    )
    pattern_keys = [*LINE_DAY_KEYS, "course"]
    single_visits = (
        visits.filter("only_visit")
        .select(*pattern_keys, "station", "call_no")
        .distinct()
    )
    indirect_edges = (
        single_visits.join(probes, [*LINE_DAY_KEYS, "station"])
        .join(
            single_visits.toDF(*pattern_keys, "other", "other_call_no"),
            [*pattern_keys, "other"],
        )
        .filter((col("other_call_no") - col("call_no")) * col("heading") >= 2)
    )
    return candidate_edges.drop("heading").join(
        indirect_edges.select(*EDGE_KEYS).distinct(), EDGE_KEYS, "left_anti"
    )


def _edge_struct(src: Column, dst: Column, time_s: Column, origin: str) -> Column:
    return struct(
        src.alias("src"),
        dst.alias("dst"),
        time_s.alias("time_s"),
        lit(origin).alias("origin"),
    )


def build_line_graph(
    edges: DataFrame, manual_links: Sequence[ManualLink] = ()
) -> DataFrame:
    """Merge the manual links into the observed edges, and add any missing reverse edges."""
    src = col("src")
    dst = col("dst")
    time_s = col("time_s")
    candidates = array(
        _edge_struct(src, dst, time_s, "observed"),
        _edge_struct(dst, src, time_s, "mirrored"),
    )
    for link in manual_links:
        a = lit(link.station_a.lower())
        b = lit(link.station_b.lower())
        link_time_s = lit(float(link.time_s))
        manual_edges = array(
            _edge_struct(a, b, link_time_s, "manual"),
            _edge_struct(b, a, link_time_s, "manual"),
        )
        matching_edges = when(col("line_ref") == link.line_ref, manual_edges).otherwise(
            array()
        )
        candidates = concat(candidates, matching_edges)
    precedence = array_position(lit(EDGE_ORIGINS), col("origin"))
    return keep_max_by_key(
        edges.select(*LINE_DAY_KEYS, inline(candidates)), EDGE_KEYS, [precedence]
    )


def line_components(visits: DataFrame, graph: DataFrame) -> DataFrame:
    """Find each line's connected components. A visited station with no edges is a singleton."""
    graph = materialize(graph.select(*EDGE_KEYS))
    self_loops = visits.select(*LINE_DAY_KEYS, "station", "station").toDF(*EDGE_KEYS)
    degrees = graph.groupBy(*LINE_DAY_KEYS, col("src").alias("node")).agg(
        count("*").alias("neighbours")
    )
    return (
        connected_components(graph.unionByName(self_loops), LINE_DAY_KEYS)
        .join(degrees, [*LINE_DAY_KEYS, "node"], "left")
        .fillna(0, ["neighbours"])
        .withColumnRenamed("node", "station")
    )


def _change_struct(date_col: str, previous_date_col: str, change_type: str) -> Column:
    return struct(
        col(date_col).alias("file_date"),
        col(previous_date_col).alias("previous_date"),
        lit(change_type).alias("change_type"),
    )


def topology_changes(edges: DataFrame) -> DataFrame:
    """Return the links added or removed since the line's previous observed day."""
    links = materialize(to_undirected(edges, LINE_DAY_KEYS))
    date_window = Window.partitionBy("line_ref").orderBy("file_date")
    line_days = (
        links.select(*LINE_DAY_KEYS)
        .distinct()
        .withColumn("before", lag("file_date").over(date_window))
        .withColumn("after", lead("file_date").over(date_window))
    )
    # Emit each link as added on its day and removed on the next; unchanged links cancel out.
    changes = [
        _change_struct("file_date", "before", "added"),
        _change_struct("after", "file_date", "removed"),
    ]
    return (
        links.join(line_days, LINE_DAY_KEYS)
        .select("line_ref", "src", "dst", inline(array(*changes)))
        .dropna()
        .groupBy(*EDGE_KEYS, "previous_date")
        .agg(when(count("*") == 1, F.max("change_type")).alias("change_type"))
        .dropna()
        .withColumnsRenamed({"src": "station_a", "dst": "station_b"})
    )


def approx_segment_times(visits: DataFrame) -> DataFrame:
    """Estimate the median and p90 running times between consecutive stations across all days."""
    quantiles = percentile_approx("run_s", [0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        _observed_segments(visits)
        .groupBy("line_ref", "src", "dst")
        .agg(
            count("*").alias("observations"),
            size(collect_set("file_date")).cast("long").alias("days"),
            quantiles[0].alias("median_s"),
            quantiles[1].alias("p90_s"),
        )
    )
