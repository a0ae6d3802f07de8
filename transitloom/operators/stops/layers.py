"""Map layers of stops, built from the history tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, exists, explode, lit, struct

from transitloom.functions.geo import point_wkb
from transitloom.operators.rows import collect_sorted_set, union_all

LAYER_TABLES = ("routes", "stops", "sequences", "trips")
STOP_KEYS = ["slug", "stop_id"]
BUS_MODE = "bus"


def stop_modes(history: Mapping[str, DataFrame]) -> DataFrame:
    """Return the sorted `modes` of the routes serving each stop version; unknown modes are null."""
    served_sequences = (
        history["trips"]
        .select("slug", "route_id", "sequence_id")
        .distinct()
        .join(
            history["routes"].select("slug", "route_id", "route_type"),
            ["slug", "route_id"],
        )
    )
    return (
        history["sequences"]
        .join(served_sequences, ["slug", "sequence_id"])
        .select("slug", explode("stop_ids").alias("stop_id"), "route_type")
        .groupBy(*STOP_KEYS)
        .agg(collect_sorted_set(struct("route_type"))["route_type"].alias("modes"))
    )


def complete_datasets(history: Mapping[str, DataFrame]) -> DataFrame:
    """Return the slugs that have rows in every table in `LAYER_TABLES`."""
    table_slugs = [
        history[name].select("slug", lit(name).alias("table")) for name in LAYER_TABLES
    ]
    table_counts = union_all(table_slugs).distinct().groupBy("slug").count()
    return table_counts.filter(col("count") == len(LAYER_TABLES)).select("slug")


def national_stop_layer(
    history: Mapping[str, DataFrame], datasets: DataFrame
) -> DataFrame:
    """Return the distinct stops in `datasets` with their modes (null for unserved stops)."""
    return (
        history["stops"]
        .join(datasets, "slug", "left_semi")
        .join(stop_modes(history), STOP_KEYS, "left")
        .select("slug", "stop_name", "location_type", "stop_lon", "stop_lat", "modes")
        .distinct()
    )


def main_stops(history: Mapping[str, DataFrame]) -> DataFrame:
    """Return top-level stations with their child stops and flags for bus and non-bus service."""
    has_bus = exists("modes", lambda mode: mode == BUS_MODE)
    has_non_bus = exists("modes", lambda mode: mode != BUS_MODE)
    stops = history["stops"]
    is_top_level = col("parent_station_id").isNull()
    children_by_parent = (
        stops.filter(~is_top_level)
        .join(stop_modes(history), STOP_KEYS, "left")
        .groupBy("slug", "parent_station_id")
        .agg(
            collect_sorted_set("stop_id").alias("children_stops"),
            (count_if(has_bus) > 0).alias("bus_stop"),
            (count_if(has_non_bus) > 0).alias("non_bus_stop"),
        )
        .withColumnRenamed("parent_station_id", "stop_id")
    )
    stations = stops.filter(is_top_level).select(
        *STOP_KEYS, "stop_name", "stop_lon", "stop_lat", "location_type"
    )
    return stations.join(children_by_parent, STOP_KEYS)


def with_geometry(stops: DataFrame) -> DataFrame:
    """Add a `geometry` column with the (longitude, latitude) point as well-known binary (WKB)."""
    return stops.withColumn("geometry", point_wkb(col("stop_lon"), col("stop_lat")))
