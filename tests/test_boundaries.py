"""Boundary tests for time and distance thresholds, with hand-computed expected values."""

import json
from datetime import date, timedelta

import pytest

from tests.support.builders import (
    make_estimated_call,
    make_estimated_journey,
    estimated_timetable,
    make_daily_service,
    line_ref,
    response,
    stop,
    stop_ref,
    timetable,
    make_stop_times,
    make_gtfs_tables,
    utc,
    write_data,
)
from tests.test_examples import STOP_POINTS, columns, write_timetable_data


def at(time: str):
    """Return the given UTC time on Monday 2025-03-31, when local time is UTC+2."""
    return utc(f"2025-03-31T{time}")


def make_poll_response(poll_time: str, **calls_by_journey: list[dict]) -> tuple:
    journeys = [
        make_estimated_journey("X", ref, calls)
        for ref, calls in calls_by_journey.items()
    ]
    return "estimated-timetable", at(poll_time), estimated_timetable(journeys)


def make_departure(arrid: str, expected: str, aimed: str = "00:00") -> dict:
    return make_estimated_call(
        arrid, at(expected).isoformat(), AimedDepartureTime=at(aimed).isoformat()
    )


def works(begin: str = "000000", end: str = "235959") -> dict:
    period = {"begin": f"20250331T{begin}", "end": f"20250331T{end}"}
    return {
        "disruption_id": "works",
        "status": "active",
        "application_periods": [period],
    }


def report(poll_time: str, *disruptions) -> tuple:
    return "line-reports", at(poll_time), {"disruptions": disruptions}


def write_live_data(folder, *responses: tuple, **tables) -> str:
    rows = [
        response(id_, *fields, line_code="X") for id_, fields in enumerate(responses)
    ]
    return write_data(folder, live_responses=rows, stop_points=STOP_POINTS, **tables)


def make_stored_call(
    journey_ref: str, arrid: str, expected: str, delay_s: float = 0, **overrides
) -> dict:
    return {
        "file_date": date(2025, 3, 31),
        "line_ref": line_ref("X"),
        "journey_ref": journey_ref,
        "stop_ref": stop_ref(arrid),
        "exp_dep_time": at(expected),
        "aim_dep_time": at(expected) - timedelta(seconds=delay_s),
    } | overrides


def test_response_body_must_be_single_json_object(results, tmp_path):
    # All bodies are deliberately malformed except the last, which only adds trailing whitespace.
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        ",{}",
        "]",
        '],"x":[1',
        " {}",
        ",null",
        " \n",
    ]
    valid_body = json.dumps({"disruptions": ["not an object", works()]})
    bodies = [f"[{valid_body}]", "null", *(valid_body + suffix for suffix in suffixes)]
    data_dir = write_live_data(
        tmp_path, *(("line-reports", at("08:00"), body) for body in bodies)
    )
    disruptions = results("flatten_disruptions", data_dir)
    assert columns(disruptions, "response_id", "disruption_no") == [
        (len(bodies) - 1, 1)
    ]
    assert columns(results("poll_health", data_dir), "unreadable") == [
        (len(bodies) - 1,)
    ]


def test_application_period_bounds_are_inclusive(results, tmp_path):
    times = ["07:59:59", "08:00:00", "09:00:00", "09:00:01"]
    data_dir = write_live_data(
        tmp_path, *(report(time, works("100000", "110000")) for time in times)
    )
    disruptions = columns(
        results("flatten_disruptions", data_dir), "end_time", "start_time"
    )
    assert [start for _, start in disruptions] == [None, at("08:00"), at("08:00"), None]


def test_disruption_impact_includes_calls_at_start_and_end(results, tmp_path):
    calls = [
        make_stored_call("before", "A", "07:59:59", 10),
        make_stored_call("at the start", "A", "08:00", 100),
        make_stored_call("cancelled", "A", "08:30", 9000, dep_status="cancelled"),
        make_stored_call("at the end", "A", "09:00", 200),
        make_stored_call("after", "A", "09:00:01", 30),
    ]
    reports = [report(time, works("100000")) for time in ("08:10", "09:00")]
    impact = results(
        "disruption_delay_impact",
        write_live_data(tmp_path, *reports, daily_calls=calls),
    )
    metric_columns = ["calls", "cancelled_calls", "mean_delay_s", "baseline_delay_s"]
    assert columns(impact, *metric_columns) == [(3, 1, 150, 20)]


def test_call_matches_trip_within_60_seconds(results, tmp_path):
    loop = make_stop_times(
        "loop", ("NET:A", "10:00:00"), ("NET:B", "10:10:00"), ("NET:A", "10:20:00")
    )
    files = timetable(
        trips=[
            {"trip_id": n, "route_id": "NET:X", "service_id": "daily"}
            for n in ("loop", "z")
        ],
        stop_times=[*loop, *make_stop_times("z", ("NET:A", "23:00:00"))],
    )
    calls = [
        make_stored_call("within", "A", "08:22:30", 90),
        make_stored_call("within", "B", "08:09:00", dep_status="cancelled"),
        make_stored_call("beyond", "A", "08:01:00.001"),
    ]
    tables = make_gtfs_tables([("town", utc("2025-01-01"), files)])
    data_dir = write_data(tmp_path, daily_calls=calls, **tables)
    matches = results("match_journeys_to_trips", data_dir)
    expected = [("beyond", None, 0), ("within", "loop", 2)]
    assert columns(matches, "journey_ref", "trip_id", "agreeing_calls") == expected
    as_run = results("as_run_timetable", data_dir)
    assert columns(as_run, "trip_id", "call_no", "status", "delay_s") == [
        ("loop", 0, "call_unseen", None),
        ("loop", 1, "cancelled", None),
        ("loop", 2, "served", 150),
        ("z", 0, "trip_unseen", None),
    ]


def test_forecast_is_evaluated_against_polls_within_six_hours(results, tmp_path):
    data_dir = write_live_data(
        tmp_path,
        make_poll_response(
            "08:00", run=[make_departure("A", "08:19:59"), make_departure("B", "08:20")]
        ),
        make_poll_response("14:00", run=[make_departure("A", "08:21")]),
        make_poll_response("14:00:01", run=[make_departure("B", "08:21")]),
    )
    errors = results("prediction_error_by_horizon", data_dir)
    assert columns(errors, "horizon_min", "forecasts", "mean_error_s") == [(10, 1, -61)]


def test_call_is_late_at_300_seconds_and_counted_in_two_sliding_windows(
    results, tmp_path
):
    revised = [
        make_departure("A", "08:34:58", "08:29:59"),
        make_departure("B", "08:35", "08:30"),
    ]
    outdated = [make_departure("A", "08:59", "08:29:59")]
    data_dir = write_live_data(
        tmp_path,
        make_poll_response("10:00", run=revised),
        make_poll_response("09:00", run=outdated),
    )
    windows = results("stream_line_delay_windows", data_dir)
    assert columns(windows, "window_start", "calls", "late_calls", "mean_delay_s") == [
        (at("07:30"), 1, 0, 299),
        (at("08:00"), 2, 1, 299.5),
        (at("08:30"), 1, 1, 300),
    ]


def test_session_window_allows_gap_of_up_to_60_minutes(results, tmp_path):
    calls = [make_departure("A", "08:30"), make_departure("B", "09:30")]
    polls = [
        make_poll_response(time, run=calls) for time in ("08:00", "09:00", "10:00:01")
    ]
    sessions = results("stream_journey_progress", write_live_data(tmp_path, *polls))
    assert columns(
        sessions, "first_poll", "polls", "stops_reached", "last_stop_ref"
    ) == [
        (at("08:00"), 2, 1, stop_ref("A")),
        (at("10:00:01"), 1, 2, stop_ref("B")),
    ]


def test_disruption_report_expires_at_four_hours(results, tmp_path):
    times = ["08:59:59", "09:00:00", "12:59:59", "13:00:00"]
    polls = [
        make_poll_response(time, **{time: [make_departure("A", "08:00")]})
        for time in times
    ]
    data_dir = write_live_data(tmp_path, report("09:00", works()), *polls)
    disrupted_journeys = columns(
        results("stream_disrupted_journeys", data_dir), "journey_ref"
    )
    assert disrupted_journeys == [("09:00:00",), ("12:59:59",)]


def test_headways_exclude_final_calls_and_calls_without_pickup(results, tmp_path):
    starts = {"a": "08:00:00", "b": "08:00:00", "c": "08:10:00", "d": "25:00:00"}
    calls = [
        c
        for id_, s in starts.items()
        for c in make_stop_times(id_, ("A", s), ("B", "26:00:00"))
    ]
    calls[4]["pickup_type"] = 1
    files = timetable(
        trips=[
            {"trip_id": id_, "route_id": "route", "service_id": "daily"}
            for id_ in starts
        ],
        stop_times=calls,
        calendar=[make_daily_service("daily", "20250331", "20250331")],
    )
    data_dir = write_timetable_data(tmp_path, ("town", "2025-01-01", files))
    headway_columns = ["stop_id", "weekday", "departures", "mean_gap_s", "max_gap_s"]
    headways = columns(results("stop_scheduled_headways", data_dir), *headway_columns)
    assert headways == [("A", 1, 3, 8.5 * 3600, 17 * 3600)]


def test_new_stop_version_adds_transfer_and_retains_previous_one(results, tmp_path):
    rule = {
        "from_stop_id": "A",
        "to_stop_id": "B",
        "transfer_type": 2,
        "to_trip_id": "gone",
    }
    snapshots = {
        "2025-01-01": timetable(transfers=[rule, rule]),
        "2025-01-02": timetable(),
        "2025-01-03": timetable(
            transfers=[rule], stops=[stop("A"), stop("B", "renamed")]
        ),
    }
    data_dir = write_timetable_data(
        tmp_path, *(("town", *snapshot) for snapshot in snapshots.items())
    )
    rules = results("merge_transfers", data_dir)
    assert columns(
        rules, "to_stop_id", "transfer_type", "to_trip_id", "first_seen"
    ) == [
        (1, "minimum_time", None, utc("2025-01-01")),
        (2, "minimum_time", None, utc("2025-01-03")),
    ]


def test_parent_without_coordinates_does_not_conflate_distant_stops(results, tmp_path):
    stops = [
        stop("hall", stop_lat=None),
        stop("door", parent="hall", stop_lat=None),
        stop("south", parent="hall"),
        stop("north", parent="hall", stop_lat=48.0),
    ]
    data_dir = write_timetable_data(tmp_path, ("town", "2025-01-01", {"stops": stops}))
    stations = set(
        columns(results("conflate_stations", data_dir), "station_lat", "station_stops")
    )
    assert sorted(lat for lat, _ in stations) == pytest.approx([45, 48])
    assert sorted(stop_count for _, stop_count in stations) == [1, 3]
