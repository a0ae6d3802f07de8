"""Daily and backfill jobs that load catalog archives into the timetable history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from transitloom.execution import materialize, scratch_scope
from transitloom.jobs.history import (
    LOG,
    WATERMARK_SCHEMA,
    WATERMARKS,
    Changes,
    log_entries,
    open_history,
    prepare_merge,
    read_log,
)
from transitloom.jobs.reports import write_report
from transitloom.operators.timetable import archives as files
from transitloom.operators.timetable.catalog import (
    pending_snapshots,
    stale_resources,
    timetable_resources,
)
from transitloom.operators.timetable.history import VERSIONED_TABLES
from transitloom.sources.archives import (
    build_archive_feed,
    unpack_archives,
    drop_corrupt_archive_records,
    write_unpacked,
)
from transitloom.sources.gtfs import SNAPSHOT_KEYS
from transitloom.sources.landing import read_history_list
from transitloom.sources.store import TableStore

FILE_READERS = {
    "stops": files.archive_stops,
    "trips": files.archive_trips,
    "stop_times": files.archive_stop_times,
}


def as_snapshots(resources: DataFrame, order_col: str) -> DataFrame:
    """Convert resources to snapshots as of their publication time, numbered by `order_col`."""
    return resources.select(
        "resource_id",
        "slug",
        col(order_col).cast("long").alias("snapshot_no"),
        col("updated_at").alias("snapshot_at"),
    )


def merge_archives(
    unpacked: DataFrame, snapshots: DataFrame, store: TableStore, slugs: set[str]
) -> Changes:
    """Return the changes that merge valid snapshot archives into the stored tables for `slugs`."""
    unpacked, records = write_unpacked(unpacked)
    statuses = materialize(files.validate_archives(snapshots, unpacked))
    is_valid = col("status") == "ok"
    changes = prepare_merge(
        build_archive_feed(records, statuses.filter(is_valid)), store, slugs
    )

    # A valid archive with no merge outcome contains only headers.
    merge_reasons = coalesce("reasons", lit(["missing_files"]))
    reasons = when(is_valid, merge_reasons).otherwise(array("status"))

    def build_outcomes() -> DataFrame:
        return statuses.join(changes.outcomes(), SNAPSHOT_KEYS, "left").withColumn(
            "reasons", reasons
        )

    return Changes(changes.replace, changes.append, build_outcomes)


def collect_timetables(catalog: DataFrame, output_dir: str) -> DataFrame:
    """Merge archives published since each dataset's watermark and return the dataset report.

    This is the daily job. Failed archives are logged with a reason and don't block the others.
    Watermarks are committed atomically with the tables, so they are never ahead of the data.
    """
    store = open_history(catalog.sparkSession, output_dir)
    watermarks = store.read(WATERMARKS, if_missing=WATERMARK_SCHEMA)
    processed = read_log(store).filter(col("slug").isNotNull())
    stale = stale_resources(catalog, watermarks)
    pending = pending_snapshots(stale.join(processed, "resource_id", "left_anti"))
    new_watermarks = (
        watermarks.union(stale.select("slug", "dataset_updated"))
        .groupBy("slug")
        .agg(F.max("watermark").alias("watermark"))
    )
    with scratch_scope(store.spark):
        snapshots = materialize(as_snapshots(pending, "merge_order"))
        slugs = store.partitions_of(snapshots)
        # IDs mostly increase over time, so this bound lets the scan skip previous runs' archives.
        min_resource_id = lit(snapshots.agg(F.min("resource_id")).first()[0])
        recent = catalog.filter(col("resource_id") >= min_resource_id)
        changes = merge_archives(
            unpack_archives(recent, only=snapshots), snapshots, store, slugs
        )
        store.commit(
            changes.replace | {WATERMARKS: new_watermarks},
            changes.append | changes.log(store),
        )
    return build_dataset_report(store)


def build_dataset_report(store: TableStore) -> DataFrame:
    """Count merged and failed archives and rows per table for each dataset with a watermark."""
    date_counts = (
        store.read("trip_dates").groupBy("slug").agg(count("*").alias("trip_dates"))
    )
    return (
        read_log(store)
        .groupBy("slug")
        .agg(
            count_if("merged").alias("merged"),
            count_if(~col("merged")).alias("failed"),
            *(F.sum(f"new_{name}").alias(name) for name in VERSIONED_TABLES),
        )
        .join(date_counts, "slug", "left")
        .join(store.read(WATERMARKS), "slug", "right")
        .fillna(0)
    )


def _match_listed_archives(
    archives: DataFrame, manifest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Match each manifest entry to the first archive with the same URL.

    Return the matched archives with their manifest IDs, and the entries missing an ID or archive.
    """
    first_ids = archives.groupBy("permanent_url").agg(
        F.min("resource_id").alias("copy")
    )
    entries = materialize(
        manifest.join(first_ids, "permanent_url", "left").drop("permanent_url")
    )
    reason = when(isnull("resource_id"), "no_id").when(isnull("copy"), "not_found")
    candidates = archives.withColumnRenamed("resource_id", "copy")
    failed = entries.filter(reason.isNotNull()).withColumn("reasons", array(reason))
    return materialize(candidates.join(entries.filter(reason.isNull()), "copy")), failed


def backfill_timetables(
    catalog: DataFrame, output_dir: str, history_list: str | None = None
) -> DataFrame:
    """Rebuild datasets from their archives in resource ID order and return their service dates.

    `history_list` is the path to a CSV export that selects the archives and assigns their IDs.
    Entries with no archive or no ID are logged without a slug, as 'not_found' or 'no_id'. Existing
    data for the rebuilt datasets is replaced; other datasets and all watermarks are unchanged.
    """
    store = open_history(catalog.sparkSession, output_dir)
    archives, failed = timetable_resources(catalog), []
    with scratch_scope(store.spark):
        if history_list is not None:
            manifest = read_history_list(store.spark, history_list)
            archives, *failed = _match_listed_archives(archives, manifest)
        snapshots = as_snapshots(archives, "resource_id")
        slugs = store.partitions_of(snapshots)
        changes = merge_archives(
            unpack_archives(archives), snapshots, store, slugs=set()
        )
        retained = read_log(store).join(snapshots, "slug", "left_anti")
        log = {
            LOG: lambda: retained.unionByName(
                log_entries(store, changes.outcomes(), *failed)
            )
        }
        store.commit(changes.replace | changes.append | log, emptied=slugs)
    return store.read("trip_dates", slugs).select(
        "slug", "service_date", "trip_ids", col("snapshot_no").alias("resource_id")
    )


def extract_file(catalog: DataFrame, file: str, report_dir: str) -> DataFrame:
    """Read a `FILE_READERS` file from all archives as a typed table and report unreadable data."""
    unpacked = materialize(unpack_archives(timetable_resources(catalog), [file]))
    problems = files.archive_problems(unpacked)
    write_report(problems, report_dir, f"unreadable archives and cells of {file}")
    return FILE_READERS[file](drop_corrupt_archive_records(unpacked))
