"""Build the as-run timetable by joining planned calls to their observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when

from transitloom.execution import run_concurrently, materialize
from transitloom.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    service_day_start,
    add_micros,
    whole_seconds_between,
)
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.punctuality.calls import RUN_KEYS
from transitloom.operators.punctuality.matching import match_journeys_to_trips
from transitloom.operators.timetable import calendars
from transitloom.operators.timetable.stop_times import TRIP_KEYS, stop_time_features
from transitloom.sources.gtfs import Feed

_TRIP_DAY_KEYS = ["service_date", "slug", "trip_id"]


def _planned_trips(calls: DataFrame, feed: Feed, network: Network) -> DataFrame:
    """Materialize the planned trips for every observed line on every observed service date."""
    lines = calls.select("line_ref").distinct()
    return materialize(
        calendars.running_trips(feed, calendars.effective_windows(feed))
        .join(calls.select("service_date").distinct(), "service_date", "left_semi")
        .join(
            lines.withColumn("route_id", network.route_id(col("line_ref"))), "route_id"
        )
        .select(*TRIP_KEYS, "service_date", "line_ref")
    )


def _best_matching_journeys(
    calls: DataFrame, feed: Feed, network: Network
) -> DataFrame:
    matches = match_journeys_to_trips(calls, feed, network).filter(
        col("trip_id").isNotNull()
    )
    best_journey = F.min(struct(-col("agreeing_calls"), "journey_ref"))["journey_ref"]
    return matches.groupBy(*_TRIP_DAY_KEYS).agg(best_journey.alias("journey_ref"))


def as_run_timetable(
    calls: DataFrame, feed: Feed, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Return each planned call on the observed lines and days, with its observed time and delay.

    Each trip is assigned its best-matching journey. If a trip calls at a stop more than once, the
    observation is assigned to the call with the nearest scheduled time. The `status` is
    'trip_unseen', 'call_unseen', 'cancelled' or 'served', and only served calls have a `delay_s`.
    """
    calls = materialize(calls)
    trips, journeys = run_concurrently(
        feed.spark,
        lambda: _planned_trips(calls, feed, network),
        lambda: _best_matching_journeys(calls, feed, network),
    )
    schedule = stop_time_features(feed.stop_times.join(trips, TRIP_KEYS, "left_semi"))
    observed_calls = calls.select(
        *RUN_KEYS,
        network.stop_id(col("stop_ref")).alias("stop_id"),
        "call_time",
        "cancelled",
    )

    day_start = service_day_start("service_date", network.time_zone)
    scheduled_time = add_micros(
        day_start, col("departure_s").cast("long") * MICROS_PER_SECOND
    )
    nearest_first = F.abs(
        micros_between("scheduled_time", "call_time")
    ).asc_nulls_last()
    stop_window = Window.partitionBy(*_TRIP_DAY_KEYS, "stop_id").orderBy(
        nearest_first, "call_no"
    )
    status = (
        when(col("journey_ref").isNull(), "trip_unseen")
        .when(col("observed_time").isNull(), "call_unseen")
        .when(col("cancelled"), "cancelled")
        .otherwise("served")
    )
    delay_s = when(
        status == "served", whole_seconds_between("scheduled_time", "observed_time")
    )
    return (
        trips.join(journeys, _TRIP_DAY_KEYS, "left")
        .join(schedule, TRIP_KEYS)
        .withColumn("scheduled_time", scheduled_time)
        .join(observed_calls, [*RUN_KEYS, "stop_id"], "left")
        .withColumn(
            "observed_time", when(row_number().over(stop_window) == 1, col("call_time"))
        )
        .select(
            *_TRIP_DAY_KEYS,
            "call_no",
            "line_ref",
            "stop_id",
            "scheduled_time",
            "journey_ref",
            "observed_time",
            status.alias("status"),
            delay_s.alias("delay_s"),
        )
    )
