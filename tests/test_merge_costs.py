"""Tests for the shuffle, sort and write costs of a history merge."""

from tests.support.builders import timetable, make_gtfs_tables, utc, write_data
from transitloom.operators.timetable import history
from transitloom.operators.timetable.history import HistoryMerge
from transitloom.sources.tables import read_feed

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def make_town_feed(spark, folder):
    tables = make_gtfs_tables([("town", utc("2025-01-01"), timetable())])
    return read_feed(spark, write_data(folder, **tables))


def test_merge_limits_partition_size_and_restores_session_config(spark, tmp_path):
    session = spark.newSession()
    observed_limits = set()

    def record_partition_limit(df):
        observed_limits.add(session.conf.get(MAX_PARTITION_BYTES_KEY, None))
        return df

    merge = HistoryMerge(make_town_feed(session, tmp_path).map(record_partition_limit))
    merge.table("transfers")
    assert observed_limits == {"16m"}
    assert {path.split(".")[-2] for path in merge.trip_id_map.inputFiles()} == {"zstd"}
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_trips_are_materialized_once_without_profile_key(spark, tmp_path, monkeypatch):
    written_columns = []
    materialize = history.materialize
    feed = make_town_feed(spark, tmp_path)

    def materialize_spy(df):
        written_columns.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(history, "materialize", materialize_spy)
    assert HistoryMerge(feed).trip_id_map.count() == feed.trips.count()
    assert [
        "profile_key" in cols for cols in written_columns if "trip_headsign" in cols
    ] == [False]
