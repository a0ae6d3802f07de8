"""Mistyped values are quarantined without affecting valid data. Bodies are malformed on purpose."""

import json

import pytest

from tests.support.builders import (
    make_estimated_call,
    make_estimated_journey,
    estimated_timetable,
    line_ref,
    response,
    stop_ref,
    utc,
    write_data,
)
from tests.support.compare import assert_same_rows, run_sql_file, collect_sorted_values
from transitloom.jobs import collectors
from transitloom.sources.tables import read_tables

DEPARTURE_TIME = "2025-03-31T08:00:00Z"
STOP_POINTS = [{"arrid": "A", "perimeter_lines": [line_ref("X")]}]


@pytest.fixture
def store(spark, tmp_path):
    return collectors.open_daily_store(spark, str(tmp_path / "store"))


@pytest.fixture
def polled(spark, tmp_path):
    def make_inputs(endpoint: str, *bodies):
        request_params = {"line_code": "X", "stop_ref": stop_ref("A")}
        responses = [
            response(
                response_id, endpoint, utc("2025-03-31T09:00"), body, **request_params
            )
            for response_id, body in enumerate(bodies)
        ]
        data_dir = write_data(
            tmp_path / "in", live_responses=responses, stop_points=STOP_POINTS
        )
        return read_tables(spark, data_dir, "live_responses", "stop_points")

    return make_inputs


def test_quarantines_mistyped_journeys_and_calls(polled, store, results, tmp_path):
    call_a = make_estimated_call("A", DEPARTURE_TIME)
    call_b = make_estimated_call("B", DEPARTURE_TIME)
    journeys = [
        "stray",
        make_estimated_journey("X", "first", [call_a, 7, call_b])
        | {"DestinationName": "not a list"},
        json.dumps(make_estimated_journey("X", "only a text", [call_a])),
        make_estimated_journey("X", "one call", call_a),
        None,
        make_estimated_journey("X", "plain line", [call_a])
        | {"LineRef": line_ref("X")},
        make_estimated_journey("X", "last", [call_a | {"StopPointRef": "A"}, call_b]),
    ]
    bodies = (
        estimated_timetable(journeys),
        estimated_timetable("none"),
        {"Siri": []},
        {},
    )
    collectors.upsert_calls(*polled("estimated-timetable", *bodies), store)

    assert collect_sorted_values(
        store.read(collectors.CALLS), "journey_ref", "journey_no", "call_no"
    ) == [
        ("first", 1, 0),
        ("first", 1, 2),
        ("last", 6, 1),
    ]
    quarantined = store.read(collectors.QUARANTINED_CALLS)
    assert collect_sorted_values(
        quarantined, "response_id", "journey_no", "call_no", "reason"
    ) == [
        (0, 0, None, "mistyped_journey"),
        (0, 1, 1, "mistyped_call"),
        (0, 2, None, "mistyped_journey"),
        (0, 3, 0, "mistyped_call_list"),
        (0, 5, None, "mistyped_journey"),
        (0, 6, 0, "no_key"),
        (1, 0, None, "mistyped_journey_list"),
        (2, 0, None, "mistyped_journey_list"),
    ]
    flattened = results("flatten_estimated_calls", str(tmp_path / "in"))
    assert_same_rows(
        flattened, run_sql_file("flatten_estimated_calls", tmp_path / "in")
    )


def test_duplicate_json_key_uses_last_value(polled, store):
    body = estimated_timetable(
        [make_estimated_journey("X", "j", [make_estimated_call("A", DEPARTURE_TIME)])]
    )
    duplicate_key_body = json.dumps(body).replace(
        '{"value": "j"}', '{"value": "j", "value": "k"}'
    )
    collectors.upsert_calls(*polled("estimated-timetable", duplicate_key_body), store)
    assert collect_sorted_values(store.read(collectors.CALLS), "journey_ref") == [
        ("k",)
    ]


def test_quarantines_malformed_monitored_visits(polled, store):
    def make_visit(call) -> dict:
        return {"MonitoredVehicleJourney": {"MonitoredCall": call}}

    def make_body(visits) -> dict:
        deliveries = [{"MonitoredStopVisit": visits}]
        return {"Siri": {"ServiceDelivery": {"StopMonitoringDelivery": deliveries}}}

    base_call = {"ExpectedDepartureTime": DEPARTURE_TIME}
    visits = [
        "stray",
        make_visit(base_call | {"Order": 4}),
        make_visit("soon"),
        make_visit(base_call | {"Order": 2.5}),
        {},
    ]
    inputs = polled(
        "stop-monitoring", make_body(visits), make_body(visits[1]), make_body(None)
    )
    collectors.append_monitored_calls(*inputs, store)
    assert collect_sorted_values(
        store.read(collectors.MONITORED_CALLS), "call_order"
    ) == [(None,), (4,)]
    quarantined = store.read(collectors.QUARANTINED_VISITS)
    assert collect_sorted_values(quarantined, "response_id", "visit_no", "reason") == [
        (0, 0, "mistyped_visit"),
        (0, 2, "mistyped_visit"),
        (0, 4, "visit_without_call"),
        (1, 0, "mistyped_visit_list"),
        (2, None, "no_visit_list"),
    ]


def test_quarantines_mistyped_disruptions(polled, store):
    disruption = {
        "disruption_id": "works",
        "status": "active",
        "severity": {"priority": True},
    }
    title = {"text": "Closed", "channel": {"name": "titre"}}
    disruptions = [
        [disruption],
        disruption | {"messages": ["stray", title], "tags": "one"},
    ]
    responses, _ = polled(
        "line-reports", {"disruptions": disruptions}, {"disruptions": disruption}
    )
    collectors.upsert_disruptions(responses, store)
    stored = store.read(collectors.DISRUPTIONS).select("*", "severity.priority")
    assert collect_sorted_values(stored, "id", "title", "tags", "priority") == [
        ("works", "Closed", [], None)
    ]
    assert collect_sorted_values(
        store.read(collectors.QUARANTINED_DISRUPTIONS), "response_id", "reason"
    ) == [
        (0, "mistyped_disruption"),
        (1, "mistyped_disruption_list"),
    ]
