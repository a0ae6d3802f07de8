"""Queries on the catalog and its compressed timetable archives."""

from pyspark.sql import DataFrame, SparkSession

from transitloom.execution import new_scratch_path
from transitloom.jobs import archives as jobs
from transitloom.operators.timetable import archives, catalog
from transitloom.sources.archives import unpack_archives
from transitloom.sources.tables import read_table


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_archives")


def _extract_file(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    return jobs.extract_file(
        _read_catalog(spark, data_dir), file_name, new_scratch_path(spark, "report")
    )


def collect_timetable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily timetable job on an empty history and report on each stale dataset."""
    return jobs.collect_timetables(
        _read_catalog(spark, data_dir), new_scratch_path(spark, "history")
    )


def backfill_timetable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all datasets in resource id order and return the trips stored for each day."""
    return jobs.backfill_timetables(
        _read_catalog(spark, data_dir), new_scratch_path(spark, "history")
    )


def pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives published since each dataset's watermark, in merge order."""
    return catalog.pending_snapshots(
        catalog.stale_resources(_read_catalog(spark, data_dir))
    )


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each timetable archive can be loaded, with its files and record count."""
    resources = catalog.timetable_resources(_read_catalog(spark, data_dir))
    unpacked = unpack_archives(resources)
    return archives.validate_archives(resources.select("resource_id", "slug"), unpacked)


def archive_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable archives, missing columns and unparseable values for publishers to fix."""
    resources = catalog.timetable_resources(_read_catalog(spark, data_dir))
    return archives.archive_problems(unpack_archives(resources))


def archive_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns publishers supply in each file and their completeness."""
    return archives.column_coverage(
        catalog.timetable_resources(_read_catalog(spark, data_dir))
    )


def read_archive_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stops from all readable archives into one typed table."""
    return _extract_file(spark, data_dir, "stops")


def read_archive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips from all readable archives into one typed table."""
    return _extract_file(spark, data_dir, "trips")


def read_archive_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stop times from all readable archives into one typed table, with times in seconds."""
    return _extract_file(spark, data_dir, "stop_times")
