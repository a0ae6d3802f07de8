"""Schemas for the eight GTFS files, and a container for their DataFrames across snapshots."""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from transitloom.execution import broadcast_if_small


class Field(NamedTuple):
    """A GTFS column definition; `required` columns must be present in the file header."""

    name: str
    kind: str = "string"
    required: bool = False


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

FILE_FIELDS = {
    "agency": (Field("agency_id"), Field("agency_name", required=True)),
    "routes": (
        Field("route_id", required=True),
        Field("route_type", "int", required=True),
        Field("agency_id"),
        Field("route_short_name"),
        Field("route_long_name"),
        Field("route_color"),
        Field("route_text_color"),
        Field("route_sort_order", "int"),
        Field("network_id"),
    ),
    "stops": (
        Field("stop_id", required=True),
        Field("stop_name", required=True),
        Field("stop_lat", "double", required=True),
        Field("stop_lon", "double", required=True),
        Field("location_type", "int"),
        Field("parent_station"),
    ),
    "trips": (
        Field("trip_id", required=True),
        Field("route_id", required=True),
        Field("service_id", required=True),
        Field("trip_headsign"),
        Field("trip_short_name"),
        Field("direction_id", "int"),
        Field("bikes_allowed", "int"),
    ),
    "stop_times": (
        Field("trip_id", required=True),
        Field("arrival_time", required=True),
        Field("departure_time", required=True),
        Field("stop_id", required=True),
        Field("stop_sequence", "int", required=True),
        Field("pickup_type", "int"),
        Field("drop_off_type", "int"),
        Field("timepoint", "int"),
    ),
    "transfers": (
        Field("from_stop_id", required=True),
        Field("to_stop_id", required=True),
        Field("transfer_type", "int", required=True),
        Field("from_route_id"),
        Field("to_route_id"),
        Field("from_trip_id"),
        Field("to_trip_id"),
        Field("min_transfer_time", "int"),
    ),
    "calendar": (
        Field("service_id", required=True),
        *(Field(weekday, "int", required=True) for weekday in WEEKDAYS),
        Field("start_date", required=True),
        Field("end_date", required=True),
    ),
    "calendar_dates": (
        Field("service_id", required=True),
        Field("date", required=True),
        Field("exception_type", "int", required=True),
    ),
}

# String columns that hold times and dates.
TIME_COLUMNS = ["arrival_time", "departure_time"]
DATE_COLUMNS = ["start_date", "end_date", "date"]

# A feed must contain all REQUIRED_FILES and at least one of CALENDAR_FILES.
REQUIRED_FILES = ["agency", "routes", "stop_times", "stops", "trips"]
CALENDAR_FILES = ["calendar", "calendar_dates"]

# Fallback ID for agencies published without one.
DEFAULT_AGENCY_ID = "default"

# A snapshot is one delivery of a dataset (slug). snapshot_no increases in merge order,
# which may differ from publication order (snapshot_at).
SNAPSHOT_KEYS = ["slug", "snapshot_no", "snapshot_at"]


def _file(name: str) -> property:
    return property(lambda feed: feed.file(name), doc=f"The records of `{name}.txt`.")


class Feed:
    """GTFS tables for any number of snapshots, each with `SNAPSHOT_KEYS` and `line_no` columns.

    `load` returns a file's table by name. It is called lazily, so a job needs only the files it
    uses.
    """

    agency = _file("agency")
    routes = _file("routes")
    stops = _file("stops")
    trips = _file("trips")
    stop_times = _file("stop_times")
    transfers = _file("transfers")
    calendar = _file("calendar")
    calendar_dates = _file("calendar_dates")

    def __init__(self, spark: SparkSession, load: Callable[[str], DataFrame]):
        self.spark = spark
        self.file = cache(load)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Apply the same transformation to all eight tables."""
        return Feed(self.spark, lambda name: transform(self.file(name)))

    def only(self, snapshots: DataFrame) -> "Feed":
        """Filter all tables to the given snapshots."""
        included_keys = snapshots.select(*SNAPSHOT_KEYS)
        return self.map(
            lambda table: table.join(included_keys, SNAPSHOT_KEYS, "left_semi")
        )

    def only_recent(self, snapshots: DataFrame) -> "Feed":
        """Filter like `only`, also pushing down the earliest `snapshot_at` to skip older data."""
        min_snapshot_micros = snapshots.agg(F.min(unix_micros("snapshot_at"))).first()[
            0
        ]
        is_recent = col("snapshot_at") >= timestamp_micros(
            lit(min_snapshot_micros).cast("bigint")
        )
        return self.map(lambda table: table.filter(is_recent)).only(
            broadcast_if_small(snapshots)
        )

    def without(self, snapshots: DataFrame) -> "Feed":
        """Exclude the given snapshots from all tables."""
        excluded_keys = broadcast_if_small(snapshots.select(*SNAPSHOT_KEYS))
        return self.map(
            lambda table: table.join(excluded_keys, SNAPSHOT_KEYS, "left_anti")
        )
