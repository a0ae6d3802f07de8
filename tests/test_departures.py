"""Tests for the departure aggregation used to compute scheduled headways."""

from tests.support.builders import (
    timetable,
    make_stop_times,
    make_gtfs_tables,
    utc,
    write_data,
)
from tests.support.compare import collect_sorted_values
from transitloom.operators.timetable.service import _aggregate_departures_by_service
from transitloom.sources.tables import read_feed


def test_aggregates_departures_without_window_sort(spark, tmp_path, capsys):
    calls = make_stop_times(
        "trip", *zip("AAAB", ["0:00:01", "0:00:01", "0:00:05", "0:01:00"])
    )
    tables = make_gtfs_tables(
        [("town", utc("2025-01-01"), timetable(stop_times=calls[::-1]))]
    )
    departures = _aggregate_departures_by_service(
        read_feed(spark, write_data(tmp_path, **tables))
    )
    departures.explain()
    assert "Window" not in capsys.readouterr().out
    assert collect_sorted_values(departures, "stop_id", "departures", "seconds") == [
        ("A", 3, [1, 5])
    ]
