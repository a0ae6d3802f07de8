"""Tests for packing rows into lists before a shuffle, regardless of input partitioning."""

from pyspark.sql.functions import collect_list, expr, sort_array, struct

from tests.support.builders import timetable, make_gtfs_tables, utc, write_data
from transitloom.operators.gathering import collect_sorted_lists, collect_sorted
from transitloom.operators.timetable.patterns import build_trip_profiles
from transitloom.sources.tables import read_feed


def test_collect_sorted_preserves_nulls_and_duplicates_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    df = session.range(500, numPartitions=3).selectExpr(
        "nullif(id % 7, 0) key",
        "nullif(int(id % 5), 1) place",
        "string(nullif(id % 3, 2)) text",
    )
    reference_agg = sort_array(collect_list(struct("place", "text"))).alias("rows")
    actual_df = collect_sorted(df, ["key"], ["place", "text"], "rows")
    assert (
        actual_df.sort("key").collect()
        == df.groupBy("key").agg(reference_agg).sort("key").collect()
    )


def test_trip_profiles_skip_pre_shuffle_sort_and_use_16_byte_digest(
    spark, tmp_path, capsys
):
    tables = make_gtfs_tables([("town", utc("2025-01-01"), timetable())])
    profiles = build_trip_profiles(
        read_feed(spark, write_data(tmp_path, **tables)).stop_times
    )
    profiles.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "MapInArrow" in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    assert [len(value) for value in profiles.first() if isinstance(value, bytes)] == [
        16
    ]


def test_collect_sorted_lists_builds_lists_only_after_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(200, numPartitions=3).selectExpr(
        "nullif(id % 40, 0) key",
        "nullif(int(id % 3), 1) place",
        "string(nullif(id % 7, 2)) text",
    )
    reference_df = df.groupBy("key").agg(
        expr("sort_array(collect_list(struct(place, text))) rows")
    )
    expected = (
        reference_df.select("key", "rows.place", "rows.text").sort("key").collect()
    )
    actual_df = collect_sorted_lists(df, ["key"], ["place", "text"])
    actual_df.explain()
    assert "MapInArrow" not in capsys.readouterr().out.partition("Exchange")[2]
    assert actual_df.sort("key").collect() == expected
