"""Tests that daily trip lists are built by merging per-service lists."""

from tests.support.builders import (
    make_daily_service,
    timetable,
    make_gtfs_tables,
    utc,
    write_data,
)
from tests.support.compare import collect_sorted_values
from transitloom.operators.timetable import calendars
from transitloom.sources.tables import read_feed


def test_trips_are_aggregated_before_join_and_merged_in_order(spark, tmp_path, capsys):
    trips = [
        {"trip_id": trip, "service_id": service}
        for trip, service in zip("dcba", "xyxy")
    ]
    calendar = [
        make_daily_service("x", "20250101", "20250102"),
        make_daily_service("y", "20250102", "20250103"),
    ]
    snapshot = "town", utc("2025-01-01"), timetable(trips=trips, calendar=calendar)
    feed = read_feed(spark, write_data(tmp_path, **make_gtfs_tables([snapshot])))
    day_types = calendars.day_types(feed, calendars.effective_windows(feed))
    daily_trips = calendars.daily_trip_lists(day_types, feed.trips, ["line_no"])
    daily_trips.explain()
    assert "collect_list" in capsys.readouterr().out.rpartition("Join")[2]
    actual = [
        "".join(ids)
        for _, ids in collect_sorted_values(daily_trips, "service_date", "trip_ids")
    ]
    assert actual == ["db", "dcba", "ca"]
