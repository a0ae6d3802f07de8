"""Convert the history tables back to GTFS files keyed by history ids."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, replace, when

from transitloom.execution import materialize
from transitloom.functions import codes
from transitloom.functions.clock import parse_compact_date
from transitloom.operators.rows import (
    collect_sorted_structs,
    collect_sorted_set,
    union_all,
    with_group_totals,
)
from transitloom.operators.timetable.calendars import DAY_ADDED
from transitloom.operators.timetable.patterns import restore_stop_times
from transitloom.sources.gtfs import Feed

# Each entry is (file, column, referenced file, referenced column).
_FOREIGN_KEYS = [
    ("routes", "agency_id", "agency", "agency_id"),
    ("stops", "parent_station", "stops", "stop_id"),
    ("trips", "route_id", "routes", "route_id"),
    ("trips", "service_id", "calendar_dates", "service_id"),
    ("stop_times", "trip_id", "trips", "trip_id"),
    ("stop_times", "stop_id", "stops", "stop_id"),
    *(
        ("transfers", f"{side}_{entity}_id", f"{entity}s", f"{entity}_id")
        for entity in ("stop", "route", "trip")
        for side in ("from", "to")
    ),
]


def _get_active_trips(history: Mapping[str, DataFrame]) -> DataFrame:
    """Return the trips that have calls and service dates.

    Trips with identical `dates` share a `service_id`, which is their lowest trip id.
    """
    daily_trips = history["trip_dates"].withColumn("trip_id", explode("trip_ids"))
    dates_by_trip = daily_trips.groupBy("slug", "trip_id").agg(
        collect_sorted_set("service_date").alias("dates")
    )
    trips = (
        history["trips"]
        .dropna(subset=["sequence_id"])
        .join(dates_by_trip, ["slug", "trip_id"])
    )
    service_id = F.min("trip_id").alias("service_id")
    return materialize(
        with_group_totals(materialize(trips), ["slug", "dates"], service_id)
    )


def _select_stops_with_ancestors(stops: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the stops whose ids are in `wanted`, along with all their ancestors."""
    join_keys = ["slug", "stop_id"]
    levels = [materialize(stops.join(wanted, join_keys, "left_semi"))]
    while not levels[-1].isEmpty():
        parent_ids = levels[-1].select(
            "slug", col("parent_station_id").alias("stop_id")
        )
        unvisited = stops.join(union_all(levels), join_keys, "left_anti")
        levels.append(materialize(unvisited.join(parent_ids, join_keys, "left_semi")))
    return union_all(levels)


def _filter_valid_transfers(
    transfers: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep the transfers whose foreign keys are each null or present in the referenced table."""
    for file, column, target, target_column in _FOREIGN_KEYS:
        if file == "transfers":
            target_ids = tables[target].select(
                "slug", col(target_column).alias(column), lit(True)
            )
            joined = transfers.join(
                target_ids.toDF("slug", column, "listed"), ["slug", column], "left"
            )
            transfers = joined.filter(col("listed") | col(column).isNull()).drop(
                "listed"
            )
    return materialize(transfers)


def _finite_or_null(column: str) -> Column:
    return when(F.abs(column) < float("inf"), col(column))


def build_gtfs_tables(history: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build GTFS tables, keyed by file name, for all trips with calls and a stored service date.

    The tables keep their `slug` column and include every record those trips reference, plus the
    transfers among them. Labels are converted back to codes. All service dates are listed in
    `calendar_dates`, so there is no weekly calendar.
    """
    trips = _get_active_trips(history)
    routes = history["routes"].join(trips, ["slug", "route_id"], "left_semi")
    sequences = history["sequences"].join(trips, ["slug", "sequence_id"], "left_semi")
    served_stop_ids = sequences.select(
        "slug", explode("stop_ids").alias("stop_id")
    ).distinct()
    calls = restore_stop_times(trips, history["sequences"], history["timings"])
    services = trips.filter(col("trip_id") == col("service_id"))
    compact_date = replace(col("day").cast("string"), lit("-"))
    tables = {
        "agency": history["agencies"].join(routes, ["slug", "agency_id"], "left_semi"),
        "routes": routes.withColumn(
            "route_type", codes.label_to_code("route_type", codes.ROUTE_TYPES)
        ),
        "stops": _select_stops_with_ancestors(
            history["stops"], served_stop_ids
        ).withColumns(
            {
                "stop_lat": _finite_or_null("stop_lat"),
                "stop_lon": _finite_or_null("stop_lon"),
                "location_type": codes.label_to_code(
                    "location_type", codes.LOCATION_TYPES
                ),
                "parent_station": col("parent_station_id"),
            }
        ),
        "trips": trips.withColumns(
            {
                "direction_id": col("opposite_direction").cast("int"),
                "bikes_allowed": codes.label_to_code("bikes_allowed", codes.BIKE_RULES),
            }
        ),
        "stop_times": calls.withColumns(
            {
                "stop_sequence": col("call_no"),
                "pickup_type": codes.label_to_code("pickup_type", codes.BOARDING_RULES),
                "drop_off_type": codes.label_to_code(
                    "drop_off_type", codes.BOARDING_RULES
                ),
                "timepoint": lit(None),
            }
        ),
        "calendar_dates": services.withColumn("day", explode("dates")).withColumns(
            {"date": compact_date, "exception_type": lit(DAY_ADDED)}
        ),
    }
    transfer_type = codes.label_to_code("transfer_type", codes.TRANSFER_TYPES)
    transfers = history["transfers"].withColumn("transfer_type", transfer_type)
    return tables | {"transfers": _filter_valid_transfers(transfers, tables)}


def find_dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each referenced `id` that is missing from its `target` table, per dataset."""

    def select_ids(file: str, column: str, target: str) -> DataFrame:
        return tables[file].select(
            "slug", lit(target).alias("target"), col(column).alias("id")
        )

    referenced_ids = [
        select_ids(file, column, target) for file, column, target, _ in _FOREIGN_KEYS
    ]
    target_columns = {target: column for _, _, target, column in _FOREIGN_KEYS}
    target_ids = union_all(
        [
            select_ids(target, column, target)
            for target, column in target_columns.items()
        ]
    )
    return (
        union_all(referenced_ids)
        .dropna()
        .distinct()
        .join(target_ids, target_ids.columns, "left_anti")
    )


def describe_trips(feed: Feed) -> DataFrame:
    """Return each trip with its route type, service dates and calls.

    Expects a published feed with one snapshot per dataset.
    """
    calls_by_trip = (
        feed.stop_times.join(
            feed.stops.select("slug", "stop_id", "stop_name"),
            ["slug", "stop_id"],
            "left",
        )
        .withColumn("stop_id", col("stop_id").cast("bigint"))
        .groupBy("slug", "trip_id")
    )
    call_columns = ["stop_id", "stop_name", "arrival_time", "departure_time"]
    service_dates = feed.calendar_dates.groupBy("slug", "service_id").agg(
        collect_sorted_set(parse_compact_date(col("date"))).alias("service_dates")
    )
    return (
        feed.trips.join(feed.routes, ["slug", "route_id"], "left")
        .join(service_dates, ["slug", "service_id"])
        .join(
            calls_by_trip.agg(
                collect_sorted_structs("stop_sequence", *call_columns).alias("calls")
            ),
            ["slug", "trip_id"],
        )
        .select(
            "slug",
            col("trip_id").cast("bigint"),
            col("route_id").cast("bigint"),
            "route_type",
            col("service_id").cast("bigint"),
            "service_dates",
            *(col(f"calls.{name}").alias(f"{name}s") for name in call_columns),
        )
    )
