"""Queries that validate snapshots and merge them into the timetable history.

The `merge_` queries skip validation. The two jobs reject invalid snapshots before merging.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.execution import new_scratch_path
from transitloom.jobs import feeds
from transitloom.operators.timetable import changes, dimensions, patterns, stop_times
from transitloom.operators.timetable.history import HistoryMerge
from transitloom.sources.tables import read_feed

RESTART_AT = datetime.datetime(2025, 2, 17, tzinfo=datetime.UTC)


def _merge(spark: SparkSession, data_dir: str) -> HistoryMerge:
    return HistoryMerge(read_feed(spark, data_dir))


def merge_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all agency versions, each with a stable id."""
    return _merge(spark, data_dir).table("agencies")


def merge_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all route versions, each with a stable id, mode and agency version."""
    return _merge(spark, data_dir).table("routes")


def merge_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop versions. Station changes cascade to child and grandchild stops."""
    return _merge(spark, data_dir).table("stops")


def merge_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stop patterns across all trips, each with a stable id."""
    return _merge(spark, data_dir).table("sequences")


def merge_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dwell and running times per stop pattern, each with a stable id."""
    return _merge(spark, data_dir).table("timings")


def merge_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated trips, each with a stable id, route, start time, pattern and timing."""
    return _merge(spark, data_dir).table("trips")


def merge_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer rules from all snapshots, with references resolved to history ids."""
    return _merge(spark, data_dir).table("transfers")


def merge_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history ids of the active trips per dataset and service date."""
    return (
        _merge(spark, data_dir)
        .table("trip_dates")
        .select("slug", "service_date", "trip_ids")
    )


def trip_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each snapshot's source trips to their history trip ids."""
    return _merge(spark, data_dir).trip_id_map.drop("snapshot_no")


def latest_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source agency, route and stop id to its latest history id."""
    return dimensions.get_latest_id_mappings(
        **_merge(spark, data_dir).tables("agencies", "routes", "stops")
    )


def stop_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's numbered calls, with dwell time and running time to the next stop."""
    return stop_times.stop_time_features(read_feed(spark, data_dir).stop_times).drop(
        "snapshot_no"
    )


def restore_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct stop times using only the history's trips, sequences and timings."""
    history = _merge(spark, data_dir).tables("trips", "sequences", "timings")
    return patterns.restore_stop_times(**history)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stops, routes and trips added, removed or changed in each snapshot."""
    return changes.snapshot_changes(read_feed(spark, data_dir))


def stop_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each stop's attribute sets."""
    return changes.stop_validity_periods(read_feed(spark, data_dir).stops)
