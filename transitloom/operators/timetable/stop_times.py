"""Parsing, ordering and per-trip aggregation of stop times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lead, length, row_number, substring

from transitloom.functions.clock import clock_seconds
from transitloom.functions.codes import BOARDING_RULES, label
from transitloom.operators.gathering import GroupTransform, map_sorted_groups
from transitloom.sources.gtfs import SNAPSHOT_KEYS

TRIP_KEYS = [*SNAPSHOT_KEYS, "trip_id"]
CALL_ORDER = ["stop_sequence", "line_no"]


def trip_window() -> WindowSpec:
    """Return a window partitioned by trip and sorted in call order."""
    return Window.partitionBy(*TRIP_KEYS).orderBy(*CALL_ORDER)


def parse_call_times(stop_times: DataFrame) -> DataFrame:
    """Drop records with a null `trip_id` and parse times into `arrival_s` and `departure_s`."""
    return stop_times.filter(col("trip_id").isNotNull()).withColumns(
        {
            "arrival_s": clock_seconds(col("arrival_time")),
            "departure_s": clock_seconds(col("departure_time")),
        }
    )


def aggregate_calls_by_trip(
    calls: DataFrame,
    columns: Sequence[str],
    transform: GroupTransform,
    output_schema: str,
) -> DataFrame:
    """Aggregate each trip into one row by applying `transform` to `columns` in call order."""
    # Trips that share an id prefix tend to be similar, so co-locating them improves compression.
    id_prefix = substring("trip_id", 1, length("trip_id") - 2)
    return map_sorted_groups(
        calls,
        TRIP_KEYS,
        [*CALL_ORDER, *columns],
        transform,
        output_schema,
        [*SNAPSHOT_KEYS, id_prefix],
    )


def stop_time_features(stop_times: DataFrame) -> DataFrame:
    """Number each trip's calls and compute dwell time and running time to the next stop.

    Durations are in seconds. Missing times are not interpolated, and negative durations are kept.
    """
    window = trip_window()
    return parse_call_times(stop_times).select(
        *TRIP_KEYS,
        (row_number().over(window) - 1).alias("call_no"),
        "stop_id",
        "arrival_s",
        "departure_s",
        (col("departure_s") - col("arrival_s")).alias("stopping_time"),
        (lead("arrival_s").over(window) - col("departure_s")).alias(
            "between_stop_time"
        ),
        label("pickup_type", BOARDING_RULES).alias("pickup_type"),
        label("drop_off_type", BOARDING_RULES).alias("drop_off_type"),
        (col("timepoint") != 0).alias("exact_times"),
    )
