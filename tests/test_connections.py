"""Tests for planned connection boundary cases and the underlying as-of join."""

import random
from datetime import timedelta

from pyspark.sql.functions import struct

from tests.support.builders import stop_ref, utc
from tests.support.compare import collect_sorted_values
from transitloom.operators.ordered import with_next_event
from transitloom.operators.punctuality.connections import planned_connections

NOON = utc("2025-03-31T12:00")


def test_transfer_window_is_two_to_thirty_minutes(spark):
    def make_call(
        line: str, aimed_s: float | None, actual_s: float, journey="a", cancelled=False
    ) -> tuple:
        times = [
            None if offset is None else NOON + timedelta(seconds=offset)
            for offset in (aimed_s, actual_s)
        ]
        return NOON.date(), line, journey, stop_ref("1"), *times, cancelled

    rows = [
        make_call("feeder", 0, 60),
        *[make_call("just made", 119.5, 500), make_call("just made", 120, 180, "b")],
        *[
            make_call("just missed", 1800, 179.5),
            make_call("just missed", None, 2000, "b"),
        ],
        *[
            make_call("tied", 300, 310, "b"),
            make_call("tied", 300, 300, "a", cancelled=True),
        ],
        make_call("last of the day", 150, 150),
        make_call("too late", 1800.5, 1800),
    ]
    columns = "service_date line_ref journey_ref stop_ref aim_time call_time cancelled".split()
    stop_points = spark.createDataFrame([("1", "zone")], ["arrid", "zdaid"]).coalesce(1)
    connections = planned_connections(
        spark.createDataFrame(rows, columns).coalesce(1), stop_points
    )
    assert collect_sorted_values(
        connections.filter("from_line = 'feeder'"), "to_line", "missed", "lost_s"
    ) == [
        ("just made", False, 60.0),
        ("just missed", True, 200.0),
        ("last of the day", True, None),
        ("tied", True, 10.0),
    ]


def test_finds_next_event_across_partitions_of_skewed_key(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    events = [("hot", rng.randrange(900), n) for n in range(5)] + [
        ("hot", 500, n) for n in (8, 7)
    ]
    probes = [("hot", time) for time in [None, *range(1000), *[500] * 500]] + [
        ("cold", 1)
    ]
    events_df = session.createDataFrame(events, ["key", "at", "no"])
    joined_df = with_next_event(
        session.createDataFrame(probes, ["key", "since"]),
        events_df.withColumn("next", struct("at", "no")),
        ["key"],
        "since",
        "next",
    )

    def find_next_event_no(key: str, since: int | None) -> int | None:
        candidates = [
            event for event in events if since is not None and event[:2] >= (key, since)
        ]
        return min(candidates)[2] if candidates and key == "hot" else None

    rows = joined_df.select("key", "since", "next.no").collect()
    assert len(rows) == len(probes) and all(
        no == find_next_event_no(key, since) for key, since, no in rows
    )
