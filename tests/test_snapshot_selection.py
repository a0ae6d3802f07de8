"""Tests that filtering by snapshot does not shuffle records, regardless of size estimates."""

import pytest

from tests.support.builders import timetable, make_gtfs_tables, utc, write_data
from transitloom.execution import broadcast_if_small, materialize
from transitloom.operators.timetable.snapshots import list_snapshots
from transitloom.sources.tables import read_feed


@pytest.mark.parametrize("choice, kept", [("without", "port"), ("only_recent", "town")])
def test_snapshot_filter_does_not_shuffle_stop_times(
    spark, tmp_path, capsys, choice, kept
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    tables = make_gtfs_tables(
        [(slug, utc("2025-01-01"), timetable()) for slug in ("town", "port")]
    )
    feed = read_feed(session, write_data(tmp_path, **tables))
    calls = getattr(feed, choice)(
        materialize(list_snapshots(feed).filter("slug = 'town'"))
    ).stop_times
    calls.explain("formatted")
    assert ") Exchange" not in capsys.readouterr().out
    assert {call.slug for call in calls.collect()} == {kept}


def test_broadcast_hint_is_skipped_above_limit(spark):
    keys = spark.range(3)
    assert broadcast_if_small(keys, limit=2) is keys
