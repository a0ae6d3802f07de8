"""Tests for building trip profiles in batches and deduplicating their arrays."""

import pytest

from transitloom.execution import materialize
from transitloom.operators.timetable.patterns import (
    deduplicate_profiles,
    build_trip_profiles,
)

CALLS_SCHEMA = """
    trip_id string, stop_sequence int, line_no bigint, stop_id string, pickup_type int,
    arrival_time string, departure_time string"""


def stop_times(spark, calls):
    snapshot_exprs = [
        "'town' slug",
        "1L snapshot_no",
        "timestamp_micros(1) snapshot_at",
    ]
    return spark.createDataFrame(calls, CALLS_SCHEMA).selectExpr(
        "*", "0 drop_off_type", *snapshot_exprs
    )


def make_same_profile_trips(count: int) -> list[tuple]:
    return [
        (
            f"T{trip:02}",
            call,
            trip * 3 + call,
            f"S{call}",
            0,
            *[f"{trip}:0{call}:00"] * 2,
        )
        for trip in range(count)
        for call in range(3)
    ]


def test_only_first_trip_per_profile_has_arrays(spark):
    profiles = (
        build_trip_profiles(stop_times(spark, make_same_profile_trips(20)))
        .sort("trip_id")
        .collect()
    )
    assert [trip.start_time for trip in profiles] == [hour * 3600 for hour in range(20)]
    assert len({trip.profile_key for trip in profiles}) == 1
    assert [trip.between_stop_times for trip in profiles] == [[60, 60, None]] + [
        None
    ] * 19


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_interleaved_calls_with_nulls_produce_complete_distinct_profiles(
    spark, batch_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    stops = {
        "a": ["x", "yz"],
        "b": ["xy", "z"],
        "c": ["", "é"],
        "d": [None, "é"],
        "e": ["x", "yz"],
    }
    calls = [
        (trip, 2, -(2**63), ids[1], 1, "8:05:00", "soon") for trip, ids in stops.items()
    ]
    calls += [
        (trip, None, 2**63 - 1, ids[0], None, None, "8:00:00")
        for trip, ids in stops.items()
    ]
    profiles = build_trip_profiles(stop_times(session, calls).coalesce(1))
    actual = deduplicate_profiles(profiles).sort("first_trip").collect()
    assert [(row.first_trip, row.stop_ids) for row in actual] == [
        (t, stops[t]) for t in "abcd"
    ]
    for row in actual:
        assert row.pickup_types == [None, 1]
        assert (row.stopping_times, row.between_stop_times) == (
            [None, None],
            [300, None],
        )


def test_deduplication_shuffles_once_with_no_preceding_sort(spark, capsys):
    slower_trip = [
        ("U00", call, 90 + call, f"S{call}", 0, *[f"{call}:00:00"] * 2)
        for call in range(3)
    ]
    profiles = materialize(
        build_trip_profiles(stop_times(spark, make_same_profile_trips(4) + slower_trip))
    )
    deduplicated = deduplicate_profiles(profiles)
    deduplicated.explain()
    _, *pre_shuffle_plans = capsys.readouterr().out.split("Exchange")
    assert len(pre_shuffle_plans) == 1 and "Sort" not in pre_shuffle_plans[0]
    first_trips = deduplicated.select("first_trip", "pattern_trip").sort("first_trip")
    assert first_trips.collect() == [("T00", "T00"), ("U00", "T00")]
