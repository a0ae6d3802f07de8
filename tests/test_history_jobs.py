"""Tests for timetable jobs across reruns, interruptions and rejected snapshots."""

from datetime import timedelta

import pytest

from tests.support.builders import (
    to_csv_entries,
    make_daily_service,
    make_resource,
    stop,
    timetable,
    make_stop_times,
    make_gtfs_tables,
    utc,
    write_data,
    make_zip,
)
from tests.support.compare import collect_sorted_values
from transitloom.jobs.archives import (
    backfill_timetables,
    collect_timetables,
    extract_file,
)
from transitloom.operators.timetable.history import HistoryMerge
from transitloom.sources.tables import read_feed, read_table

DAYS = [utc("2025-02-01T12:00") + timedelta(10 * step) for step in range(6)]


def make_feed(spark, directory, *timetables):
    snapshots = [
        ("town", published_at, files) for published_at, files in zip(DAYS, timetables)
    ]
    return read_feed(spark, write_data(directory, **make_gtfs_tables(snapshots)))


def make_catalog(spark, directory, *resources):
    return read_table(
        spark, write_data(directory, feed_archives=list(resources)), "feed_archives"
    )


def archive(**files) -> bytes:
    return make_zip(to_csv_entries(timetable(**files)))


def test_station_rename_creates_one_new_version_of_child_and_grandchild(
    spark, tmp_path
):
    descendants = [
        stop("quay", parent="hall"),
        stop("door", parent="quay"),
        stop("step", parent="door"),
    ]
    before, after = (
        {"stops": [*descendants, stop("hall", name)]} for name in ("Old", "New")
    )
    stops = HistoryMerge(
        make_feed(spark, tmp_path, before, after, after, before)
    ).table("stops")
    assert collect_sorted_values(
        stops, "stop_id", "original_stop_id", "parent_station_id"
    ) == [
        (0, "quay", 3),
        (1, "door", 0),
        (2, "step", 1),
        (3, "hall", None),
        (4, "hall", None),
        (5, "quay", 4),
        (6, "door", 5),
    ]


def test_unreadable_archives_and_cells_are_reported(spark, tmp_path):
    calls = [
        call | {"timepoint": "yes"} for call in make_stop_times("trip", ("A", "8h", ""))
    ]
    resources = make_resource(1, DAYS[0], archive(stop_times=calls)), make_resource(
        2, DAYS[0], None
    )
    extract_file(
        make_catalog(spark, tmp_path, *resources),
        "stop_times",
        str(tmp_path / "report"),
    )
    report = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_values(
        report, "resource_id", "reason", "column_name", "detail"
    ) == [
        (1, "unreadable_cell", "arrival_time", "8h"),
        (1, "unreadable_cell", "timepoint", "yes"),
        (2, "bad_zip", None, "File is not a zip file"),
    ]
