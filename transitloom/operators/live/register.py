"""Validate stored calls against the stop register and count them by zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.ordered import number_rows
from transitloom.operators.rows import collect_sorted_set


def unknown_call_stops(
    daily_calls: DataFrame, stop_points: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Return the stops that appear in calls but are missing from the stop register."""
    known_stops = stop_points.select(network.stop_ref("arrid").alias("stop_ref"))
    return (
        daily_calls.groupBy("stop_ref", "line_ref", "file_date")
        .count()
        .join(known_stops, "stop_ref", "left_anti")
        .groupBy("stop_ref")
        .agg(
            F.sum("count").alias("calls"),
            collect_sorted_set("line_ref").alias("line_refs"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )


def zone_stop_frequency(
    daily_calls: DataFrame, stop_points: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Rank zone names by call count for each day, excluding unknown stops."""
    zones = stop_points.select(network.stop_ref("arrid").alias("stop_ref"), "zdaname")
    counts = (
        daily_calls.groupBy("file_date", "stop_ref")
        .count()
        .join(zones, "stop_ref")
        .groupBy("file_date", "zdaname")
        .agg(F.sum("count").alias("calls"))
    )
    ranked = number_rows(
        counts, ["file_date"], [desc("calls"), "zdaname"], "frequency_rank", 1
    )
    return ranked.select("file_date", "frequency_rank", "zdaname", "calls")
