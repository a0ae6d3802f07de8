"""Map disrupted line sections to the stations they cover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, inline, least, lower

from transitloom.execution import materialize
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.graph.search import Graphs
from transitloom.operators.lines.observations import LINE_DAY_KEYS


def disrupted_stations(
    disruptions: DataFrame, graphs: Graphs, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Return the stations on any shortest path between a disrupted section's endpoints, per day."""
    sections = materialize(
        disruptions.select("file_date", "id", "line", inline("from_to"))
        .select(
            "file_date",
            network.line_ref("line").alias("line_ref"),
            "id",
            lower("from_stop.name").alias("start"),
            lower("to_stop.name").alias("end"),
        )
        .filter(col("start") != col("end"))
    )
    endpoints = sections.select(
        *LINE_DAY_KEYS, explode(array("start", "end")).alias("source")
    )
    hop_counts = materialize(
        graphs.shortest_paths(endpoints).select(
            *LINE_DAY_KEYS, "source", "node", "hops"
        )
    )

    def alias_hop_counts(source_col: str, node_col: str, hops_col: str) -> DataFrame:
        return hop_counts.toDF(*LINE_DAY_KEYS, source_col, node_col, hops_col)

    section_keys = [*LINE_DAY_KEYS, "start", "end"]
    section_stations = (
        alias_hop_counts("start", "end", "length")
        .join(sections, section_keys, "left_semi")
        .join(
            alias_hop_counts("start", "station", "from_start"),
            [*LINE_DAY_KEYS, "start"],
        )
        .join(
            alias_hop_counts("end", "station", "from_end"),
            [*LINE_DAY_KEYS, "end", "station"],
        )
        .filter(col("from_start") + col("from_end") == col("length"))
    )
    return (
        sections.join(section_stations, section_keys)
        .groupBy("file_date", "id", "station", "line_ref")
        .agg(bool_or(least("from_start", "from_end") == 0).alias("is_section_end"))
    )
