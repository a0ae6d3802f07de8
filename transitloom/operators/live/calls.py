"""Vehicle calls from estimated-timetable and stop-monitoring responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode_outer,
    when,
)

from transitloom.execution import with_columns_computed_once, materialize
from transitloom.functions.clock import parse_instant
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.rows import keep_max_by_key
from transitloom.sources.responses import (
    ESTIMATED_TIMETABLE,
    STOP_MONITORING,
    Part,
    body_part,
    parse_responses,
)

LONG_TRAIN_FEATURE = "longTrain"

# Columns of the daily call files, followed by the columns that identify a call's source poll.
CALL_COLUMNS = [
    "file_date",
    "line_ref",
    "journey_ref",
    "dest_ref",
    "dest_name",
    "stop_ref",
    "longtrain",
    "dep_status",
    "arr_status",
    "exp_dep_time",
    "exp_arr_time",
    "aim_dep_time",
    "aim_arr_time",
]
POLL_COLUMNS = {
    "polled_at": "timestamp",
    "response_id": "bigint",
    "journey_no": "int",
    "call_no": "int",
}

_TIME_FIELDS = {
    "exp_dep_time": "ExpectedDepartureTime",
    "exp_arr_time": "ExpectedArrivalTime",
    "aim_dep_time": "AimedDepartureTime",
    "aim_arr_time": "AimedArrivalTime",
}


def recency_order() -> list[Column]:
    """Return recency sort keys for call reports; within a response, the first ranks highest."""
    return [col("polled_at"), col("response_id"), -col("journey_no"), -col("call_no")]


def _call_times(call: Column) -> dict[str, Column]:
    return {name: parse_instant(call[field]) for name, field in _TIME_FIELDS.items()}


def _destination(journey: Column) -> list[Column]:
    return [
        journey["DestinationRef"]["value"].alias("dest_ref"),
        get(journey["DestinationName"], 0)["value"].alias("dest_name"),
    ]


def _is_long_train(journey: Column) -> Column:
    return get(journey["VehicleFeatureRef"], 0) == LONG_TRAIN_FEATURE


def tracked_lines(stop_points: DataFrame) -> DataFrame:
    """Return the distinct monitored lines, materialized so Spark knows the table is small."""
    lines = stop_points.select(explode("perimeter_lines").alias("line_ref"))
    return materialize(lines.distinct())


def flatten_estimated_calls(responses: DataFrame, stop_points: DataFrame) -> DataFrame:
    """Return one row per reported call on a tracked line; `is_past` is false for forecasts."""
    return (
        parse_calls_with_errors(responses, stop_points)
        .filter(col("fault").isNull())
        .drop("fault")
    )


def parse_calls_with_errors(responses: DataFrame, stop_points: DataFrame) -> DataFrame:
    """Parse the calls on tracked lines, emitting a row with `fault` set for each invalid record.

    A bad response, or a type mismatch in a journey, call or list, does not affect other records.
    """

    def extract_calls(journey: Part) -> Column:
        return journey.at("EstimatedCalls", "EstimatedCall").elements("call")

    has_error = col("fault").isNotNull()
    delivery = body_part("Siri", "ServiceDelivery", "EstimatedTimetableDelivery", 0)
    journey_list = delivery.at(
        "EstimatedJourneyVersionFrame", 0, "EstimatedVehicleJourney"
    )
    journey_entries = journey_list.elements("journey", "LineRef", calls=extract_calls)
    journey = col("journey.value")
    call = col("call.value")
    journeys = (
        parse_responses(responses, ESTIMATED_TIMETABLE)
        .select(
            "response_id",
            "polled_at",
            "fault",
            posexplode_outer(journey_entries).alias("journey_no", "journey"),
        )
        .withColumn("fault", coalesce("fault", "journey.fault"))
        .withColumn("line_ref", journey["LineRef"]["value"])
        .join(
            tracked_lines(stop_points).withColumn("tracked", lit(True)),
            "line_ref",
            "left",
        )
        .filter(col("tracked") | has_error)
    )
    calls = journeys.select(
        "response_id",
        "journey_no",
        "polled_at",
        "line_ref",
        journey["DatedVehicleJourneyRef"]["value"].alias("journey_ref"),
        *_destination(journey),
        _is_long_train(journey).alias("longtrain"),
        "fault",
        posexplode_outer("journey.calls").alias("call_no", "call"),
    ).filter(col("call_no").isNotNull() | has_error)
    latest_time = greatest("exp_dep_time", "exp_arr_time", "polled_at")
    return with_columns_computed_once(calls, _call_times(call)).select(
        "response_id",
        "journey_no",
        "call_no",
        "polled_at",
        "line_ref",
        "journey_ref",
        "dest_ref",
        "dest_name",
        call["StopPointRef"]["value"].alias("stop_ref"),
        "longtrain",
        call["DepartureStatus"].alias("dep_status"),
        call["ArrivalStatus"].alias("arr_status"),
        *_TIME_FIELDS,
        (latest_time == col("polled_at")).alias("is_past"),
        coalesce("fault", "call.fault").alias("fault"),
    )


def newest_calls(calls: DataFrame) -> DataFrame:
    """Keep the latest report per day, journey and stop, breaking ties by the largest values."""
    return keep_max_by_key(
        calls,
        ["file_date", "journey_ref", "stop_ref"],
        [*recency_order(), *CALL_COLUMNS],
    )


def monitored_visits(
    responses: DataFrame, stop_points: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Return the visits at each line's monitored stops, or a placeholder row if a response has none.

    `reason` is null unless the response or the visit is invalid.
    """
    monitored_stops = stop_points.select(
        network.stop_ref("arrid").alias("stop_ref"),
        explode(array_distinct("perimeter_lines")).alias("asked_line"),
        col("arrname").alias("stop_name"),
    )
    delivery = body_part("Siri", "ServiceDelivery", "StopMonitoringDelivery", 0)
    visits = delivery.at("MonitoredStopVisit").elements(
        "visit", "MonitoredVehicleJourney", "MonitoredCall"
    )
    is_call_missing = (
        col("visit_no").isNotNull() & col("journey.MonitoredCall").isNull()
    )
    missing_call_reason = when(is_call_missing, "visit_without_call")
    return (
        parse_responses(responses, STOP_MONITORING)
        .withColumn("asked_line", network.line_ref("line_code"))
        .join(monitored_stops, ["stop_ref", "asked_line"])
        .select(
            "response_id",
            "polled_at",
            "stop_ref",
            "stop_name",
            coalesce("fault", when(visits.isNull(), "no_visit_list")).alias("reason"),
            posexplode_outer(visits).alias("visit_no", "visit"),
        )
        .withColumn("journey", col("visit.value.MonitoredVehicleJourney"))
        .withColumn("reason", coalesce("reason", "visit.fault", missing_call_reason))
        .drop("visit")
    )


def past_monitored_calls(visits: DataFrame) -> DataFrame:
    """Return visits whose vehicle departed (or arrived, at a terminus) before the poll time."""
    journey = col("journey")
    call = journey["MonitoredCall"]
    times = _call_times(call)
    # Coalesce before parsing: a malformed departure is not a terminus, so don't use the arrival.
    call_time = parse_instant(
        coalesce(call["ExpectedDepartureTime"], call["ExpectedArrivalTime"])
    )
    return visits.filter(call_time < col("polled_at")).select(
        "response_id",
        "visit_no",
        "polled_at",
        journey["LineRef"]["value"].alias("line"),
        "stop_ref",
        "stop_name",
        journey["OperatorRef"]["value"].alias("operator_ref"),
        call["ArrivalStatus"].alias("arr_status"),
        call["DepartureStatus"].alias("dep_status"),
        *(times[name].alias(name) for name in sorted(times)),
        call["Order"].try_cast("bigint").alias("call_order"),
        *_destination(journey),
        _is_long_train(journey).alias("long_train"),
    )
