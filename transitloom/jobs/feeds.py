"""Publish the stored timetable history as GTFS archives."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from transitloom.execution import materialize, scratch_scope
from transitloom.jobs.history import open_history, read_history
from transitloom.operators.timetable import publishing
from transitloom.sources.archives import build_archive_feed, unpack_files
from transitloom.sources.zipping import list_feed_archives, write_feed_archives


def export_feeds(
    spark: SparkSession,
    history_dir: str,
    output_dir: str,
    date_range: tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Write one archive per dataset, covering all stored dates or the inclusive `date_range`.

    Datasets with no active trips are skipped. Nothing is written if there are dangling references.
    Return a summary of each trip, read back from the exported archives.
    """
    history = read_history(open_history(spark, history_dir))
    if date_range is not None:
        history["trip_dates"] = history["trip_dates"].filter(
            col("service_date").between(*date_range)
        )
    with scratch_scope(spark):
        gtfs_tables = publishing.build_gtfs_tables(history)
        if dangling := publishing.find_dangling_references(gtfs_tables).head():
            raise ValueError(
                f"The history in {history_dir} lacks a row that it uses: {dangling}"
            )
        write_feed_archives(gtfs_tables, output_dir)
    return read_exported_trips(spark, output_dir)


def read_exported_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read each trip, with its mode, dates and calls, from the exported archives in `folder`."""
    id_cols = {"resource_id": monotonically_increasing_id()}
    archives = materialize(list_feed_archives(spark, folder).withColumns(id_cols))
    snapshot_cols = {"snapshot_no": lit(0), "snapshot_at": lit(None).cast("timestamp")}
    snapshots = archives.drop("path").withColumns(snapshot_cols)
    unpacked = materialize(unpack_files(archives), partition_by="file")
    return publishing.describe_trips(build_archive_feed(unpacked, snapshots))
