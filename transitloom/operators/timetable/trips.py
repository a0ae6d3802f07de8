"""Merge trips, transfers and trip service dates into the timetable history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from transitloom.execution import materialize
from transitloom.functions.codes import BIKE_RULES, TRANSFER_TYPES, label
from transitloom.operators.timetable.dimensions import build_route_id_periods
from transitloom.operators.timetable.versions import (
    merge_versions,
    resolve_history_ids,
    find_new_versions,
    with_version_id,
)
from transitloom.sources.gtfs import SNAPSHOT_KEYS

TRIP_ATTRIBUTES = [
    "route_id",
    "start_time",
    "timing_id",
    "sequence_id",
    "trip_headsign",
    "trip_short_name",
    "opposite_direction",
    "bikes_allowed",
]
TRANSFER_ATTRIBUTES = [
    "from_stop_id",
    "to_stop_id",
    "transfer_type",
    "from_route_id",
    "to_route_id",
    "from_trip_id",
    "to_trip_id",
    "min_transfer_time",
]


def encode_trips(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Convert each source trip's route id, direction and bike rule to the history format."""
    return (
        resolve_history_ids(records, "route_id", build_route_id_periods(routes))
        .withColumns(
            {
                "opposite_direction": col("direction_id") != 0,
                "bikes_allowed": label("bikes_allowed", BIKE_RULES, if_null=0),
            }
        )
        .withColumnRenamed("trip_id", "original_trip_id")
        .drop("direction_id")
    )


def merge_trips(encoded_trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Append a trip for each new set of attributes, ignoring service id and source trip id."""
    return merge_versions(encoded_trips, stored, "trip_id", TRIP_ATTRIBUTES, "line_no")


def trip_id_map(encoded_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Map each source trip record to its history `trip_id`."""
    matched_trips = with_version_id(encoded_trips, trips, "trip_id", TRIP_ATTRIBUTES)
    return matched_trips.select(
        *SNAPSHOT_KEYS, "line_no", "original_trip_id", "service_id", "trip_id"
    )


def resolve_transfer_ids(
    records: DataFrame, stop_periods: DataFrame, routes: DataFrame
) -> DataFrame:
    """Label transfer types and replace source stop and route ids with history ids."""
    transfers = records.withColumn(
        "transfer_type", label("transfer_type", TRANSFER_TYPES)
    )
    route_periods = build_route_id_periods(routes)
    for end in ("from", "to"):
        transfers = resolve_history_ids(transfers, f"{end}_stop_id", stop_periods)
        transfers = resolve_history_ids(transfers, f"{end}_route_id", route_periods)
    return transfers


def merge_transfers(
    transfers: DataFrame, stored: DataFrame, id_map: DataFrame
) -> DataFrame:
    """Resolve trip ids and append the transfers that are not yet stored.

    Stop and route ids must already be resolved. Source trip ids are scoped to their snapshot.
    """
    join_keys = [*SNAPSHOT_KEYS, "original_trip_id"]
    referenced_trips = transfers.select(
        *SNAPSHOT_KEYS, explode(array("from_trip_id", "to_trip_id"))
    )
    trip_ids = (
        id_map.join(referenced_trips.dropna().toDF(*join_keys), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.max("trip_id").alias("trip_id"))
    )
    for end in ("from", "to"):
        transfers = (
            transfers.withColumnRenamed(f"{end}_trip_id", "original_trip_id")
            .join(trip_ids, join_keys, "left")
            .drop("original_trip_id")
            .withColumnRenamed("trip_id", f"{end}_trip_id")
        )
    new_transfers = materialize(
        find_new_versions(transfers, stored, TRANSFER_ATTRIBUTES, "line_no")
    )
    return stored.unionByName(
        new_transfers.withColumnRenamed("snapshot_at", "first_seen").drop("line_no")
    )


def merge_trip_dates(
    new_days: DataFrame, windows: DataFrame, stored: DataFrame
) -> DataFrame:
    """Replace each dataset's stored days with `new_days` from its earliest new window onward."""
    cutoff_dates = windows.groupBy("slug").agg(
        F.min("first_day").alias("first_new_day")
    )
    retained_days = stored.join(cutoff_dates, "slug", "left").filter(
        col("first_new_day").isNull() | (col("service_date") < col("first_new_day"))
    )
    return retained_days.drop("first_new_day").unionByName(new_days)
