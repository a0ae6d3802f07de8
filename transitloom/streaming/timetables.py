"""Incrementally update each dataset's daily timetable as archives arrive in any order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from transitloom.execution import materialize, scratch_scope
from transitloom.jobs.archives import as_snapshots
from transitloom.operators.timetable import calendars
from transitloom.operators.timetable.archives import validate_archives
from transitloom.operators.timetable.catalog import timetable_resources
from transitloom.sources.archives import build_archive_feed, unpack_archives
from transitloom.sources.day_ranges import replace_days
from transitloom.sources.gtfs import SNAPSHOT_KEYS
from transitloom.sources.store import SMALL_PARTITION_ROWS, TableStore
from transitloom.streaming.runner import start_merge_stream

LANDED_ARCHIVES = "landed_archives"
TIMETABLE_DAYS = "timetable_days"

_LANDED_SCHEMA = """
    resource_id bigint, slug string, snapshot_no bigint, snapshot_at timestamp, status string,
    first_day date, last_day date"""
_MERGE_ORDER = ["snapshot_at", "snapshot_no"]


def open_timetable_store(
    spark: SparkSession, folder: str, keep_commits: int | None = None
) -> TableStore:
    """Open the daily timetable store in `folder`, which does not need to exist yet."""
    return TableStore(
        spark,
        folder,
        "slug",
        [LANDED_ARCHIVES],
        keep_commits,
        share_below=SMALL_PARTITION_ROWS,
    )


def update_timetable_days(catalog_rows: DataFrame, store: TableStore) -> None:
    """Log each new archive with its status and overwrite the days on which it is in effect.

    An archive's effective date range can only shrink as others arrive, so only the new archives'
    effective days are computed, and only the date ranges they overlap are rewritten. The log is
    append-only, and archives already in it are skipped without being unzipped.
    """
    resources = timetable_resources(catalog_rows)
    archive_log = store.read(LANDED_ARCHIVES, if_missing=_LANDED_SCHEMA)
    new_archives = (
        as_snapshots(resources, "resource_id")
        .join(archive_log, "resource_id", "left_anti")
        .distinct()
    )
    with scratch_scope(store.spark):
        new_archives = materialize(new_archives)
        unpacked = materialize(
            unpack_archives(resources, only=new_archives), partition_by="file"
        )
        archive_statuses = materialize(validate_archives(new_archives, unpacked))
        valid_archives = archive_statuses.filter(col("status") == "ok")
        feed = build_archive_feed(unpacked, valid_archives)
        new_entries = archive_statuses.join(
            calendars.service_windows(feed), SNAPSHOT_KEYS, "left"
        )
        new_entries = materialize(new_entries.select(*archive_log.columns))

        existing_entries = archive_log.join(valid_archives, "slug", "left_semi")
        all_windows = existing_entries.unionByName(new_entries).select(
            *SNAPSHOT_KEYS, "first_day", "last_day"
        )
        effective_windows = calendars.truncate_at_successors(all_windows, _MERGE_ORDER)
        day_types = calendars.day_types(
            feed, effective_windows.join(valid_archives, SNAPSHOT_KEYS, "left_semi")
        )
        daily_trips = calendars.daily_trip_lists(
            day_types, calendars.published_trips(feed)
        )
        overrides = calendars.override_windows(all_windows, _MERGE_ORDER).join(
            valid_archives, SNAPSHOT_KEYS, "left_semi"
        )
        updated_days = replace_days(
            store, TIMETABLE_DAYS, daily_trips, materialize(overrides)
        )
        store.commit({TIMETABLE_DAYS: updated_days}, {LANDED_ARCHIVES: new_entries})


def start_timetable_days_stream(
    catalog_rows: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `timetable_days`."""
    merge_batch = partial(update_timetable_days, store=store)
    return start_merge_stream(catalog_rows, store, TIMETABLE_DAYS, merge_batch, every)


def timetable_days(store: TableStore) -> DataFrame:
    """Return the archive in effect and its published trip IDs for each dataset and service date."""
    return store.read(TIMETABLE_DAYS).select(
        "slug", "service_date", col("snapshot_no").alias("resource_id"), "trip_ids"
    )
