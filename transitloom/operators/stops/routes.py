"""Build a network's line layer, containing the geometry of each route."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    last,
    least,
    lit,
    posexplode_outer,
    struct,
    when,
)

from transitloom.functions.geo import distance_m, is_located
from transitloom.operators.rows import collect_sorted_set
from transitloom.operators.stops.layers import STOP_KEYS

_ROUTE_KEYS = ["slug", "route_id"]
_SEQUENCE_KEYS = ["slug", "sequence_id"]


def _sequence_segments(history: Mapping[str, DataFrame]) -> DataFrame:
    """Return each sequence's stops with the `segment` from the previous stop with coordinates."""
    lon, lat = col("stop_lon"), col("stop_lat")
    point = when(is_located(lat, lon), struct(lon.alias("lon"), lat.alias("lat")))
    calls = history["sequences"].select(
        *_SEQUENCE_KEYS, posexplode_outer("stop_ids").alias("call_no", "stop_id")
    )
    call_points = calls.join(
        history["stops"].select(*STOP_KEYS, point.alias("here")), STOP_KEYS, "left"
    )

    call_window = Window.partitionBy(*_SEQUENCE_KEYS).orderBy("call_no")
    current, previous = col("here"), col("before")
    last_valid_point = last(current, True).over(
        call_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    endpoints = {"a": least(current, previous), "b": greatest(current, previous)}
    coordinates = [
        endpoints[end][axis].alias(f"{axis}_{end}")
        for end in endpoints
        for axis in ("lon", "lat")
    ]
    segment = when(current != previous, struct(*coordinates))
    return call_points.withColumn("before", last_valid_point).select(
        *_SEQUENCE_KEYS, "stop_id", segment.alias("segment")
    )


def route_lines(history: Mapping[str, DataFrame]) -> DataFrame:
    """Return `stop_ids`, `segments` and `length_m` per route version that has a trip with calls.

    A segment connects two consecutive stops of a trip that have different, valid coordinates.
    Segments are undirected and deduplicated, so every branch and express link appears exactly once.
    """

    def add_segment_length(total: Column, segment: Column) -> Column:
        return total + distance_m(
            *(segment[field] for field in ("lat_a", "lon_a", "lat_b", "lon_b"))
        )

    route_sequences = history["trips"].select(*_ROUTE_KEYS, "sequence_id").distinct()
    geometries = (
        _sequence_segments(history)
        .join(route_sequences, _SEQUENCE_KEYS)
        .groupBy(*_ROUTE_KEYS)
        .agg(
            collect_sorted_set("stop_id").alias("stop_ids"),
            collect_sorted_set("segment").alias("segments"),
        )
        .withColumn("length_m", aggregate("segments", lit(0.0), add_segment_length))
    )
    routes = history["routes"].select(
        *_ROUTE_KEYS, "route_type", "route_long_name", "route_color"
    )
    return routes.join(geometries, _ROUTE_KEYS)
