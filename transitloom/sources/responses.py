"""Schemas and parsing for the JSON response bodies of the three real-time endpoints.

Each body is parsed once as a VARIANT and then cast to its endpoint's schema. The cast applies per
value, so a type mismatch nulls only that value. The VARIANT is used to distinguish mismatches from
missing values, so no data is dropped silently.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from transitloom.execution import (
    with_columns_computed_once,
    repartition_if_underparallelized,
)

ESTIMATED_TIMETABLE = "estimated-timetable"
STOP_MONITORING = "stop-monitoring"
LINE_REPORTS = "line-reports"

_VALUE_SCHEMA = "struct<value: string>"
_JOURNEY_FIELDS = f"""
    LineRef: {_VALUE_SCHEMA}, OperatorRef: {_VALUE_SCHEMA}, DestinationRef: {_VALUE_SCHEMA},
    DestinationName: array<{_VALUE_SCHEMA}>, VehicleFeatureRef: array<string>"""
_CALL_FIELDS = """
    ArrivalStatus: string, DepartureStatus: string,
    ExpectedArrivalTime: string, ExpectedDepartureTime: string,
    AimedArrivalTime: string, AimedDepartureTime: string"""
_STOP_SCHEMA = "struct<id: string, name: string>"
SECTION_SCHEMA = f"struct<`from`: {_STOP_SCHEMA}, `to`: {_STOP_SCHEMA}>"
SEVERITY_SCHEMA = (
    "struct<name: string, effect: string, color: string, priority: bigint>"
)
# Read integers as strings first, because a direct cast would also coerce decimals and booleans.
_DISRUPTION_SCHEMA = f"""struct<
    disruption_id: string, status: string, category: string, cause: string, tags: array<string>,
    severity: {SEVERITY_SCHEMA.replace("bigint", "string")},
    messages: array<struct<text: string, channel: struct<name: string>>>,
    application_periods: array<struct<`begin`: string, `end`: string>>,
    impacted_objects: array<struct<
        pt_object: struct<id: string>, impacted_section: {SECTION_SCHEMA}, impacted_rail_section: {SECTION_SCHEMA}
    >>
>"""

PAYLOAD_SCHEMAS = {
    ESTIMATED_TIMETABLE: f"""
        Siri: struct<ServiceDelivery: struct<
            EstimatedTimetableDelivery: array<struct<
                EstimatedJourneyVersionFrame: array<struct<
                    EstimatedVehicleJourney: array<struct<
                        {_JOURNEY_FIELDS},
                        DatedVehicleJourneyRef: {_VALUE_SCHEMA},
                        EstimatedCalls: struct<
                            EstimatedCall: array<struct<StopPointRef: {_VALUE_SCHEMA}, {_CALL_FIELDS}>>
                        >
                    >>
                >>
            >>
        >>""",
    STOP_MONITORING: f"""
        Siri: struct<ServiceDelivery: struct<
            StopMonitoringDelivery: array<struct<
                MonitoredStopVisit: array<struct<
                    MonitoredVehicleJourney: struct<
                        {_JOURNEY_FIELDS}, MonitoredCall: struct<{_CALL_FIELDS}, `Order`: string>
                    >
                >>
            >>
        >>""",
    LINE_REPORTS: f"disruptions: array<{_DISRUPTION_SCHEMA}>",
}

_ANY_OBJECT_SCHEMA = "unused: string"
# The sentinel is random so that it cannot collide with the contents of a response body.
_END_MARKER = f"end_{uuid.uuid4().hex}"
_BODY_JSON_PATH = "$[0]"


class Part(NamedTuple):
    """A JSON node: its typed `value`, its `path`, and whether it or an ancestor is `mistyped`."""

    value: Column
    path: Column
    mistyped: Column

    def at(self, *segments: str | int) -> "Part":
        """Return the nested node at the given path of field names and array indices."""
        part = self
        for segment in segments:
            if isinstance(segment, str):
                child = part._inner(part.value[segment], lit(f".{segment}"))
            else:
                child = part._inner(get(part.value, segment), lit(f"[{segment}]"))
            part = child._replace(mistyped=part.mistyped | child.mistyped)
        return part

    def elements(
        self, label: str, *checked_path: str, **extra_fields: Callable[["Part"], Column]
    ) -> Column:
        """Map this array to structs of `value`, `fault` and `extra_fields`, preserving positions.

        `fault` is 'mistyped_<label>' if the element or its field at `checked_path` has the wrong
        type. A non-array value yields a single element with the fault 'mistyped_<label>_list'.
        """

        def validate_element(value: Column, index: Column) -> Column:
            element = self._inner(value, concat(lit("["), index, lit("]")))
            fault = when(self.value.isNull(), f"mistyped_{label}_list").when(
                element.at(*checked_path).mistyped, f"mistyped_{label}"
            )
            extra_cols = [
                when(fault.isNull(), fn(element)).alias(name)
                for name, fn in extra_fields.items()
            ]
            return struct(value.alias("value"), fault.alias("fault"), *extra_cols)

        placeholder = when(self.mistyped, array(lit(None)))
        return transform(coalesce(self.value, placeholder), validate_element)

    def _inner(self, value: Column, segment: Column) -> "Part":
        path = concat(self.path, segment)
        is_present = try_variant_get("document", path, "string").isNotNull()
        return Part(value, path, value.isNull() & is_present)


def body_part(*segments: str | int) -> Part:
    """Return the payload node at the given path, for rows produced by `parse_responses`."""
    return Part(col("payload"), lit(_BODY_JSON_PATH), lit(False)).at(*segments)


def has_failed() -> Column:
    """Return whether a response has an HTTP error status, regardless of its body."""
    return col("http_status") >= 400


def with_payload(responses: DataFrame, fields: str = _ANY_OBJECT_SCHEMA) -> DataFrame:
    """Add the parsed body as `payload`; null on an HTTP error or if not one complete JSON object.

    Configures the session to allow duplicate JSON keys, in which case the last value is kept.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # Spark stops parsing after the first JSON value. Wrapping the body in an array that ends with
    # a sentinel lets the same parse also detect truncation and trailing content.
    wrapped = concat(lit("["), "body", lit(f',"{_END_MARKER}"]'))
    document = when(~has_failed(), try_parse_json(wrapped))
    parsed_df = with_columns_computed_once(responses, {"document": document})
    is_complete = try_variant_get("document", "$[1]", "string") == _END_MARKER
    payload = try_variant_get("document", _BODY_JSON_PATH, f"struct<{fields}>")
    return with_columns_computed_once(
        parsed_df, {"payload": when(is_complete, payload)}
    )


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the responses from the given endpoint."""
    return responses.filter(col("endpoint") == endpoint)


def parse_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's responses into `payload`, or set `fault` to 'failed' or 'unreadable'."""
    endpoint_df = repartition_if_underparallelized(
        filter_by_endpoint(responses, endpoint), "response_id"
    )
    fault = when(has_failed(), "failed").when(col("payload").isNull(), "unreadable")
    return (
        with_payload(endpoint_df, PAYLOAD_SCHEMAS[endpoint])
        .drop("body")
        .withColumn("fault", fault)
    )
