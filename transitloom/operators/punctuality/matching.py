"""Compare and match observed journeys to the timetable without a shared journey id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    sequence,
    struct,
    try_divide,
    unix_micros,
)

from transitloom.execution import run_concurrently, materialize
from transitloom.functions.clock import MICROS_PER_SECOND, service_day_start
from transitloom.functions.numbers import floor_div
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.punctuality.calls import RUN_KEYS
from transitloom.operators.rows import collect_sorted_set
from transitloom.operators.timetable import calendars
from transitloom.operators.timetable.calendars import SERVICE_KEYS
from transitloom.operators.timetable.stop_times import TRIP_KEYS, parse_call_times
from transitloom.sources.gtfs import Feed

_ROUTE_DAY_KEYS = ["service_date", "route_id"]


def planned_vs_observed(
    calls: DataFrame, feed: Feed, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Count planned trips and observed journeys for every observed line on every observed day."""
    line_day_keys = ["service_date", "line_ref"]
    journey_counts = (
        calls.groupBy(*RUN_KEYS)
        .agg(bool_and("cancelled").alias("cancelled"))
        .groupBy(*line_day_keys)
        .agg(
            count_if(~col("cancelled")).alias("observed"),
            count_if("cancelled").alias("cancelled_journeys"),
        )
    )
    observed, windows = run_concurrently(
        calls.sparkSession,
        lambda: materialize(journey_counts),
        lambda: calendars.effective_windows(feed),
    )
    trips_per_service = (
        calendars.published_trips(feed).groupBy(*SERVICE_KEYS, "route_id").count()
    )
    planned = (
        calendars.expand_by_service_date(trips_per_service, feed, windows)
        .groupBy(*_ROUTE_DAY_KEYS)
        .agg(F.sum("count").alias("planned"))
    )
    # The array stays small: one element per calendar day, regardless of the number of calls.
    service_dates = observed.agg(collect_set("service_date")).scalar()
    return (
        observed.select("line_ref")
        .distinct()
        .withColumns(
            {"days": service_dates, "route_id": network.route_id(col("line_ref"))}
        )
        .withColumn("service_date", explode("days"))
        .join(observed, line_day_keys, "left")
        .join(planned, _ROUTE_DAY_KEYS, "left")
        .select(*line_day_keys, "planned", "observed", "cancelled_journeys")
        .fillna(0)
        .withColumn("delivered_share", try_divide("observed", "planned"))
    )


def _candidate_departures(
    feed: Feed, windows: DataFrame, route_days: DataFrame, time_zone: str
) -> DataFrame:
    """Return scheduled departures, in epoch microseconds, for trips on the given route days.

    Trips with identical schedules are deduplicated, keeping the one the tie-breaker would select.
    """
    trips = materialize(
        calendars.running_trips(feed, windows)
        .join(route_days, _ROUTE_DAY_KEYS, "left_semi")
        .select(*TRIP_KEYS, *_ROUTE_DAY_KEYS)
    )
    schedules = (
        parse_call_times(feed.stop_times.join(trips, TRIP_KEYS, "left_semi"))
        .groupBy(*TRIP_KEYS)
        .agg(collect_sorted_set(struct("stop_id", "departure_s")).alias("schedule"))
    )
    day_start = unix_micros(service_day_start("service_date", time_zone))
    return (
        trips.join(schedules, TRIP_KEYS)
        .groupBy(*_ROUTE_DAY_KEYS, "schedule")
        .agg(F.min(struct("slug", "trip_id")).alias("trip"))
        .select(*_ROUTE_DAY_KEYS, "trip.*", inline("schedule"))
        .withColumn(
            "scheduled", day_start + col("departure_s").cast("long") * MICROS_PER_SECOND
        )
    )


def match_journeys_to_trips(
    calls: DataFrame,
    feed: Feed,
    network: Network = DEFAULT_NETWORK,
    tolerance_s: int = 60,
) -> DataFrame:
    """Match each journey to the trip on the same route and day with the most matching calls.

    A call matches a trip that is scheduled at its stop within the tolerance. The range join is
    binned into short time slots, so each call is compared with only a few candidate trips.
    """
    timed_calls = calls.select(
        *RUN_KEYS,
        network.route_id(col("line_ref")).alias("route_id"),
        network.stop_id(col("stop_ref")).alias("stop_id"),
        unix_micros(coalesce("aim_time", "call_time")).alias("aimed"),
    )
    observed, windows = run_concurrently(
        calls.sparkSession,
        lambda: materialize(timed_calls),
        lambda: calendars.effective_windows(feed),
    )
    route_days = observed.select(*_ROUTE_DAY_KEYS).distinct()
    departures = _candidate_departures(feed, windows, route_days, network.time_zone)

    aimed = col("aimed")
    scheduled = col("scheduled")
    tolerance = tolerance_s * MICROS_PER_SECOND
    slot_size = 4 * tolerance + MICROS_PER_SECOND
    slots = sequence(
        floor_div(aimed - tolerance, slot_size), floor_div(aimed + tolerance, slot_size)
    )
    best_matches = (
        observed.withColumn("slot", explode(slots))
        .join(
            departures.withColumn("slot", floor_div(scheduled, slot_size)),
            [*_ROUTE_DAY_KEYS, "stop_id", "slot"],
        )
        .filter(F.abs(scheduled - aimed) <= tolerance)
        .groupBy(*RUN_KEYS, "slug", "trip_id")
        .agg(count_distinct("stop_id").alias("agreeing_calls"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.min(struct(-col("agreeing_calls"), "slug", "trip_id")).alias("trip"),
            F.max("agreeing_calls").alias("agreeing_calls"),
        )
        .select(*RUN_KEYS, "trip.slug", "trip.trip_id", "agreeing_calls")
    )
    journeys = observed.groupBy(*RUN_KEYS).agg(count("*").alias("calls"))
    return journeys.join(best_matches, RUN_KEYS, "left").fillna(0, ["agreeing_calls"])
