"""Small test cases with hand-computed results that also serve as operator examples."""

import json
from datetime import date, timedelta

from tests.support.builders import (
    make_estimated_call,
    make_estimated_journey,
    estimated_timetable,
    make_daily_service,
    line_ref,
    response,
    stop,
    stop_monitoring,
    stop_ref,
    timetable,
    make_stop_times,
    make_gtfs_tables,
    utc,
    write_data,
)

STOP_POINTS = [
    {"arrid": id_, "arrname": id_, "perimeter_lines": [line_ref("X")]}
    for id_ in "ABCDEF"
]


def columns(rows: list[dict], *names: str) -> list[tuple]:
    return sorted(tuple(row[name] for name in names) for row in rows)


def write_timetable_data(directory, *snapshots: tuple[str, str, dict]) -> str:
    parsed_snapshots = [
        (slug, utc(published_at), files) for slug, published_at, files in snapshots
    ]
    return write_data(directory, **make_gtfs_tables(parsed_snapshots))


def test_restores_stop_times_up_to_first_missing_time(results, tmp_path):
    calls = [
        ("A", "23:59:00", "24:01:30"),
        ("B", "24:00:00"),
        ("A", None),
        ("B", "100:00:00"),
    ]
    files = timetable(stop_times=make_stop_times("trip", *calls)[::-1])
    restored = results(
        "restore_stop_times",
        write_timetable_data(tmp_path, ("town", "2025-01-01", files)),
    )
    assert columns(
        restored, "call_no", "stop_id", "arrival_time", "departure_time"
    ) == [
        (0, 0, "23:59:00", "24:01:30"),
        (1, 1, "24:00:00", "24:00:00"),
        (2, 0, None, None),
        (3, 1, None, None),
    ]


def test_snapshot_supersedes_all_days_from_its_start_date(results, tmp_path):
    service_removal = {"service_id": "daily", "date": "20250104", "exception_type": 2}
    service = make_daily_service("daily", "20240101", "20250105")
    short_feed = timetable(calendar=[service], calendar_dates=[service_removal])
    expired_feed = timetable(
        calendar=[make_daily_service("daily", "20240101", "20241231")]
    )
    snapshots = {
        "2025-01-01": timetable(),
        "2025-01-03": short_feed,
        "2025-01-04": expired_feed,
    }
    data_dir = write_timetable_data(
        tmp_path, *(("town", *snapshot) for snapshot in snapshots.items())
    )
    days = results("governing_snapshots", data_dir)
    assert columns(days, "service_date", "snapshot_at", "active_services") == [
        (date(2025, 1, 1), utc("2025-01-01"), 1),
        (date(2025, 1, 2), utc("2025-01-01"), 1),
        (date(2025, 1, 3), utc("2025-01-03"), 1),
        (date(2025, 1, 4), utc("2025-01-03"), 0),
        (date(2025, 1, 5), utc("2025-01-03"), 1),
    ]


def test_type_mismatch_nulls_only_the_affected_field(results, tmp_path):
    call_time = "2025-03-31T08:00:00Z"
    polled_at = utc("2025-03-31T09:00")
    calls = [
        make_estimated_call("A", call_time, StopPointRef="not an object"),
        make_estimated_call("B", call_time),
    ]
    body = estimated_timetable([make_estimated_journey("X", "morning", calls)])
    visits = [
        {"MonitoredCall": {"Order": order, "ExpectedArrivalTime": call_time}}
        for order in ("x", 2)
    ]
    request_params = {"line_code": "X", "stop_ref": stop_ref("A")}
    responses = [
        response(1, "estimated-timetable", polled_at, body),
        response(2, "estimated-timetable", polled_at, json.dumps(body) + "}"),
        response(
            3, "stop-monitoring", polled_at, stop_monitoring(visits), **request_params
        ),
    ]
    data_dir = write_data(tmp_path, live_responses=responses, stop_points=STOP_POINTS)
    estimated = columns(
        results("flatten_estimated_calls", data_dir), "call_no", "stop_ref"
    )
    monitored = columns(
        results("collect_monitored_calls", data_dir), "visit_no", "call_order"
    )
    assert estimated == [(0, None), (1, stop_ref("B"))]
    assert monitored == [(0, None), (1, 2)]


def test_branching_line_with_express_and_short_turn(results, tmp_path):
    calls = [
        {
            "file_date": date(2025, 3, 31),
            "line_ref": line_ref("X"),
            "journey_ref": stop_pattern,
            "stop_ref": stop_ref(station),
            "exp_dep_time": utc("2025-03-31T08:00") + timedelta(minutes=stop_index),
        }
        for stop_pattern in ["ABCDE", "ABCDF", "ADE", "BCD", "FDCB", "CDC"]
        for stop_index, station in enumerate(stop_pattern)
    ]
    data_dir = write_data(tmp_path, daily_calls=calls, stop_points=STOP_POINTS)
    positions = dict(columns(results("line_layout", data_dir), "station", "position_s"))
    assert positions == {"a": -120, "b": -60, "c": 0, "d": 60, "e": 120, "f": 120}
    journeys = results("classify_journeys", data_dir)
    assert columns(journeys, "journey_ref", "direction", "branch") == [
        ("ABCDE", "forward", "e"),
        ("ABCDF", "forward", "f"),
        ("ADE", "forward", "e"),
        ("BCD", "forward", "Unknown fwd"),
        ("CDC", None, None),
        ("FDCB", "backward", "a"),
    ]
