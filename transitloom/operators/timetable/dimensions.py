"""Versioned dimension tables for agencies, routes and stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from transitloom.execution import materialize
from transitloom.functions.codes import LOCATION_TYPES, ROUTE_TYPES, label
from transitloom.operators.rows import keep_max_by_key, union_all
from transitloom.operators.timetable.versions import (
    STORED_SENTINEL,
    append_versions,
    build_id_periods,
    merge_versions,
    resolve_history_ids,
    find_new_versions,
)
from transitloom.sources.gtfs import DEFAULT_AGENCY_ID, SNAPSHOT_KEYS

AGENCY_ATTRIBUTES = ["original_agency_id", "agency_name"]
ROUTE_ATTRIBUTES = [
    "original_route_id",
    "route_type",
    "original_agency_id",
    "route_short_name",
    "route_long_name",
    "route_color",
    "route_text_color",
    "route_sort_order",
    "network_id",
    "agency_id",
]
STOP_ATTRIBUTES = [
    "original_stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "location_type",
    "original_parent_station_id",
]


def build_route_id_periods(routes: DataFrame) -> DataFrame:
    """Build the validity periods that map each source route id to its route version."""
    return build_id_periods(routes, "original_route_id", "route_id")


def build_stop_id_periods(stops: DataFrame) -> DataFrame:
    """Build the validity periods that map each source stop id to its stop version."""
    return build_id_periods(stops, "original_stop_id", "stop_id")


def merge_agencies(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a version for each new pair of agency id and name."""
    incoming = records.withColumn(
        "original_agency_id", coalesce("agency_id", lit(DEFAULT_AGENCY_ID))
    )
    return merge_versions(incoming, stored, "agency_id", AGENCY_ATTRIBUTES, "line_no")


def merge_routes(
    records: DataFrame, stored: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Add a version for each new or changed route, including routes whose agency changed."""
    incoming = records.withColumns(
        {
            "original_route_id": col("route_id"),
            "original_agency_id": col("agency_id"),
            "route_type": label("route_type", ROUTE_TYPES),
        }
    )
    incoming = resolve_history_ids(
        incoming,
        "agency_id",
        build_id_periods(agencies, "original_agency_id", "agency_id"),
    )
    return merge_versions(incoming, stored, "route_id", ROUTE_ATTRIBUTES, "line_no")


def _find_children_to_reversion(
    incoming: DataFrame, parents: DataFrame, already_versioned: DataFrame
) -> DataFrame:
    """Return the child stops of `parents` in the same snapshot, excluding `already_versioned`."""
    parent_ids = parents.select(
        *SNAPSHOT_KEYS, col("original_stop_id").alias("original_parent_station_id")
    )
    return (
        incoming.filter(col("original_stop_id").isNotNull())
        .join(parent_ids, parent_ids.columns, "left_semi")
        .join(already_versioned, [*SNAPSHOT_KEYS, "original_stop_id"], "left_anti")
        .groupBy(*SNAPSHOT_KEYS, *STOP_ATTRIBUTES)
        .agg(F.min("line_no").alias("line_no"))
    )


def merge_stops(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a version for each new or changed stop, then for its children and grandchildren.

    Changes can be detected from the records alone, so all snapshots are processed in one batch.
    New versions have a null `parent_station_id` until `resolve_parent_stations` fills it in.
    """
    incoming = records.withColumnsRenamed(
        {"stop_id": "original_stop_id", "parent_station": "original_parent_station_id"}
    ).withColumn("location_type", label("location_type", LOCATION_TYPES, if_null=0))

    changed = materialize(
        find_new_versions(incoming, stored, STOP_ATTRIBUTES, "line_no")
    )
    children = materialize(_find_children_to_reversion(incoming, changed, changed))
    grandchildren = _find_children_to_reversion(
        incoming, children, changed.unionByName(children)
    )
    new_versions = union_all(
        [
            stops.withColumn("generation", lit(generation))
            for generation, stops in enumerate([changed, children, grandchildren])
        ]
    ).withColumn("parent_station_id", lit(None).cast("long"))
    return append_versions(stored, new_versions, "stop_id", ["generation", "line_no"])


def resolve_parent_stations(stops: DataFrame, stop_periods: DataFrame) -> DataFrame:
    """Fill each null `parent_station_id` with the parent's version as of the stop's snapshot.

    A parent first published in a later snapshot resolves to its earliest version. Parents are
    looked up in `stop_periods`, the output of `build_stop_id_periods` for all stop versions.
    """
    with_parent_key = stops.withColumn("parent", col("original_parent_station_id"))
    resolved = resolve_history_ids(
        with_parent_key, "parent", stop_periods, look_ahead=True
    )
    filled = resolved.withColumn(
        "parent_station_id", coalesce("parent_station_id", "parent")
    )
    return filled.drop("parent")


def get_changed_stops(stops: DataFrame, stop_periods: DataFrame) -> DataFrame:
    """Return new versions from `merge_stops`, plus stored ones with a newly resolved parent."""
    resolved = resolve_parent_stations(
        stops.filter(isnull("parent_station_id")), stop_periods
    )
    return resolved.filter(
        (col("snapshot_no") != STORED_SENTINEL) | isnotnull("parent_station_id")
    )


def deduplicate_stop_versions(stop_versions: DataFrame) -> DataFrame:
    """Keep one row per stop version, preferring the row with a resolved parent."""
    return keep_max_by_key(stop_versions, ["slug", "stop_id"], ["parent_station_id"])


def get_latest_id_mappings(
    agencies: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the latest history id and the version count for each source id."""
    id_mappings = [
        versions.select(
            "slug",
            lit(entity).alias("entity"),
            col(f"original_{entity}_id").alias("original_id"),
            col(f"{entity}_id").alias("history_id"),
        )
        for entity, versions in {
            "agency": agencies,
            "route": routes,
            "stop": stops,
        }.items()
    ]
    return (
        union_all(id_mappings)
        .filter(col("original_id").isNotNull())
        .groupBy("slug", "entity", "original_id")
        .agg(F.max("history_id").alias("latest_id"), count("*").alias("versions"))
    )
