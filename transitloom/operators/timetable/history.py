"""Schemas of the eight history tables and the pipeline that merges snapshots into them."""

from collections.abc import Callable, Mapping
from functools import partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from transitloom.execution import (
    compact_tasks,
    run_concurrently,
    materialize,
    limit_broadcast_size,
    locked_cached_property,
)
from transitloom.operators.rows import union_all
from transitloom.operators.timetable import calendars, dimensions, patterns, trips
from transitloom.operators.timetable.versions import STORED_SENTINEL
from transitloom.sources.gtfs import SNAPSHOT_KEYS, Feed
from transitloom.sources.tables import create_empty_table

HISTORY_SCHEMAS = {
    "agencies": """
        slug string, agency_id bigint, original_agency_id string, agency_name string,
        first_seen timestamp""",
    "routes": """
        slug string, route_id bigint, original_route_id string, route_type string,
        original_agency_id string, route_short_name string, route_long_name string,
        route_color string, route_text_color string, route_sort_order int, network_id string,
        agency_id bigint, first_seen timestamp""",
    "stops": """
        slug string, stop_id bigint, original_stop_id string, stop_name string, stop_lat double,
        stop_lon double, location_type string, original_parent_station_id string,
        parent_station_id bigint, first_seen timestamp""",
    "sequences": """
        slug string, sequence_id bigint, stop_ids array<bigint>, pickup_types array<string>,
        drop_off_types array<string>, first_seen timestamp""",
    "timings": """
        slug string, timing_id bigint, sequence_id bigint, stopping_times array<int>,
        between_stop_times array<int>, first_seen timestamp""",
    "trips": """
        slug string, trip_id bigint, route_id bigint, start_time int, timing_id bigint,
        sequence_id bigint, trip_headsign string, trip_short_name string,
        opposite_direction boolean, bikes_allowed string, first_seen timestamp""",
    "transfers": """
        slug string, from_stop_id bigint, to_stop_id bigint, transfer_type string,
        from_route_id bigint, to_route_id bigint, from_trip_id bigint, to_trip_id bigint,
        min_transfer_time int, first_seen timestamp""",
    "trip_dates": """
        slug string, service_date date, trip_ids array<bigint>, snapshot_no bigint,
        snapshot_at timestamp""",
}
VERSIONED_TABLES = [name for name in HISTORY_SCHEMAS if name != "trip_dates"]


def _merge_step(method: Callable[["HistoryMerge"], DataFrame]) -> property:
    """Wrap a merge step as a cached property that runs with bounded task and broadcast sizes."""

    @wraps(method)
    def wrapper(merge: "HistoryMerge") -> DataFrame:
        with compact_tasks(merge._spark), limit_broadcast_size(merge._spark):
            return method(merge)

    return locked_cached_property(wrapper)


class HistoryMerge:
    """Merge all snapshots of `feed` into the `stored` history tables.

    The number of Spark jobs doesn't depend on the number of datasets or snapshots. Tables are
    computed lazily: the first access evaluates only that table and its dependencies.
    """

    def __init__(self, feed: Feed, stored: Mapping[str, DataFrame] | None = None):
        self._feed = feed
        self._stored_tables = stored or {}
        self._spark = feed.spark

    def table(self, name: str) -> DataFrame:
        """Return a full history table with the columns defined in `HISTORY_SCHEMAS`."""
        return getattr(self, f"_{name}").select(*self._stored(name).columns)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Compute several full history tables concurrently and return them by name."""
        steps = [partial(self.table, name) for name in names]
        return dict(zip(names, run_concurrently(self._spark, *steps)))

    def additions(self, name: str) -> DataFrame:
        """Return the rows that this merge upserts into a table.

        Stored rows are replaced only for service dates covered by this merge and for stops with
        a newly resolved parent.
        """
        if name == "trip_dates":
            upserts = self._new_days
        elif name == "stops":
            upserts = dimensions.get_changed_stops(
                self._unlinked_stops, self._stop_periods
            )
        else:
            upserts = self._added(name)
        return upserts.select(*self._stored(name).columns)

    def addition_counts(self) -> DataFrame:
        """Count new versions per snapshot in `new_<table>` columns, omitting snapshots with none."""
        new_versions = [
            self._added(name).select("slug", "snapshot_no", "first_seen", lit(name))
            for name in VERSIONED_TABLES
        ]
        return (
            union_all([df.toDF(*SNAPSHOT_KEYS, "table") for df in new_versions])
            .groupBy(*SNAPSHOT_KEYS)
            .agg(
                *(
                    count_if(col("table") == t).alias(f"new_{t}")
                    for t in VERSIONED_TABLES
                )
            )
        )

    @_merge_step
    def trip_id_map(self) -> DataFrame:
        """The mapping from each source trip record to its history trip id."""
        return materialize(trips.trip_id_map(self._encoded_trips, self._trips))

    @_merge_step
    def windows(self) -> DataFrame:
        """The effective date range of each merged snapshot."""
        return calendars.effective_windows(self._feed)

    def _added(self, name: str) -> DataFrame:
        versions = (
            self._unlinked_stops if name == "stops" else getattr(self, f"_{name}")
        )
        return versions.filter(col("snapshot_no") != STORED_SENTINEL)

    def _stored(self, name: str) -> DataFrame:
        if name in self._stored_tables:
            return self._stored_tables[name]
        return create_empty_table(self._spark, HISTORY_SCHEMAS[name])

    def _stored_versions(self, name: str) -> DataFrame:
        return self._stored(name).withColumn("snapshot_no", lit(STORED_SENTINEL))

    @_merge_step
    def _agencies(self) -> DataFrame:
        return dimensions.merge_agencies(
            self._feed.agency, self._stored_versions("agencies")
        )

    @_merge_step
    def _routes(self) -> DataFrame:
        stored = self._stored_versions("routes")
        return dimensions.merge_routes(self._feed.routes, stored, self._agencies)

    @_merge_step
    def _unlinked_stops(self) -> DataFrame:
        return dimensions.merge_stops(self._feed.stops, self._stored_versions("stops"))

    @_merge_step
    def _stop_periods(self) -> DataFrame:
        return materialize(dimensions.build_stop_id_periods(self._unlinked_stops))

    @_merge_step
    def _stops(self) -> DataFrame:
        return dimensions.resolve_parent_stations(
            self._unlinked_stops, self._stop_periods
        )

    @_merge_step
    def _profiles(self) -> DataFrame:
        return materialize(patterns.build_trip_profiles(self._feed.stop_times))

    @_merge_step
    def _distinct_profiles(self) -> DataFrame:
        return materialize(patterns.deduplicate_profiles(self._profiles))

    @_merge_step
    def _patterns(self) -> DataFrame:
        profiles, stop_periods = run_concurrently(
            self._spark, lambda: self._distinct_profiles, lambda: self._stop_periods
        )
        return materialize(patterns.extract_snapshot_patterns(profiles, stop_periods))

    @_merge_step
    def _sequences(self) -> DataFrame:
        return patterns.merge_sequences(
            self._patterns, self._stored_versions("sequences")
        )

    @_merge_step
    def _timed_patterns(self) -> DataFrame:
        sequences = self._sequences
        profiles = self._distinct_profiles
        return materialize(
            patterns.extract_snapshot_timings(profiles, self._patterns, sequences)
        )

    @_merge_step
    def _timings(self) -> DataFrame:
        return patterns.merge_timings(
            self._timed_patterns, self._stored_versions("timings")
        )

    @_merge_step
    def _trip_records(self) -> DataFrame:
        return trips.encode_trips(self._feed.trips, self._routes)

    @_merge_step
    def _encoded_trips(self) -> DataFrame:
        records, timings = run_concurrently(
            self._spark, lambda: self._trip_records, lambda: self._timings
        )
        # Hashes don't compress, so replace them with ids before joining the wide trip records.
        profiles = patterns.with_schedule_ids(
            self._profiles, self._timed_patterns, timings
        )
        return materialize(patterns.with_profile_keys(records, profiles))

    @_merge_step
    def _trips(self) -> DataFrame:
        return trips.merge_trips(self._encoded_trips, self._stored_versions("trips"))

    @_merge_step
    def _located_transfers(self) -> DataFrame:
        stop_periods = self._stop_periods
        routes = self._routes
        return materialize(
            trips.resolve_transfer_ids(self._feed.transfers, stop_periods, routes)
        )

    @_merge_step
    def _transfers(self) -> DataFrame:
        transfers, id_map = run_concurrently(
            self._spark, lambda: self._located_transfers, lambda: self.trip_id_map
        )
        return trips.merge_transfers(
            transfers, self._stored_versions("transfers"), id_map
        )

    @_merge_step
    def _new_days(self) -> DataFrame:
        day_types, id_map = run_concurrently(
            self._spark,
            lambda: calendars.day_types(self._feed, self.windows),
            lambda: self.trip_id_map,
        )
        return calendars.daily_trip_lists(day_types, id_map, order=["line_no"])

    @_merge_step
    def _trip_dates(self) -> DataFrame:
        return trips.merge_trip_dates(
            self._new_days, self.windows, self._stored("trip_dates")
        )
