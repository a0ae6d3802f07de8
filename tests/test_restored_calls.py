"""Tests that stop times are restored from arrays without shuffling the exploded rows."""

from tests.support.compare import collect_sorted_values
from transitloom.operators.timetable.patterns import restore_stop_times


def test_calls_are_exploded_after_last_shuffle(spark, capsys):
    trips = spark.createDataFrame(
        [("town", i, i, 100) for i in range(3)],
        "slug string, trip_id long, timing_id long, start_time int",
    )
    sequences = spark.createDataFrame(
        [("town", 0, [7, 8, 9], ["allowed"] * 3, ["allowed"] * 3)],
        ["slug", "sequence_id", "stop_ids", "pickup_types", "drop_off_types"],
    )
    durations = [
        ([1, 2, 3], [9, -8, None]),
        ([1, None, 3], [5, 5, None]),
        ([0] * 3, [4, 4, None]),
    ]
    timings = spark.createDataFrame(
        [("town", timing_id, 0, *arrays) for timing_id, arrays in enumerate(durations)],
        "slug string, timing_id long, sequence_id long, stopping_times array<int>,"
        " between_stop_times array<int>",
    )
    calls = restore_stop_times(trips, sequences, timings.coalesce(1))
    calls.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Generate")[0]
    arrivals = [
        row[-1]
        for row in collect_sorted_values(calls, "trip_id", "call_no", "arrival_s")
    ]
    assert arrivals == [100, 110, 104, 100, 106, None, 100, 104, 108]
