"""Merge timetable archives on disk into the history without using a catalog.

The history log records every processed file, so later runs ingest only new files. The tables and
the log are committed atomically, so an interrupted run is safe to retry.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnull,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    timestamp_seconds,
    try_to_date,
    unix_date,
    when,
    zeroifnull,
)

from transitloom.execution import materialize, scratch_scope
from transitloom.files import SharedPath
from transitloom.jobs.archives import merge_archives
from transitloom.jobs.history import (
    LOG,
    NEW_ROWS,
    log_entries,
    log_with_days,
    open_history,
    read_log,
)
from transitloom.operators.rows import join_null_safe
from transitloom.operators.timetable.archives import FAILED_STATUSES
from transitloom.sources.archives import unpack_files
from transitloom.sources.folders import list_files, slug_of
from transitloom.sources.store import TableStore

_FILE_KEYS = ["slug", "file_name"]
_DATED_NAME_PATTERN = r"(?is)\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9]).*\.zip\z"
_INVALID_PATH_REASONS = ["no_dataset", "undated"]


def _find_new_snapshots(files: DataFrame, log: DataFrame) -> DataFrame:
    """Return unlogged files as snapshots, continuing each dataset's numbering in name order."""
    max_snapshot_nos = log.groupBy("slug").agg(F.max("snapshot_no").alias("reached"))
    # Window partitions stay small: one row per file, regardless of dataset size.
    file_rank = row_number().over(Window.partitionBy("slug").orderBy("file_name"))
    return (
        join_null_safe(files, log, _FILE_KEYS, "left_anti")
        .join(max_snapshot_nos, "slug", "left")
        .select(
            *_FILE_KEYS,
            "path",
            (zeroifnull("reached") + file_rank).alias("snapshot_no"),
            timestamp_seconds(unix_date("day").cast("bigint") * 86_400).alias(
                "snapshot_at"
            ),
        )
        .withColumn("resource_id", monotonically_increasing_id())
    )


def _merge_files(files: DataFrame, store: TableStore) -> DataFrame:
    with scratch_scope(store.spark):
        snapshots = materialize(_find_new_snapshots(files, read_log(store)))
        slugs = store.partitions_of(snapshots)
        if slugs or LOG not in store:
            reason = when(isnull("slug"), "no_dataset").when(
                isnull("snapshot_at"), "undated"
            )
            valid = snapshots.filter(reason.isNull())
            reasons = array(reason).alias("reasons")
            invalid = snapshots.filter(reason.isNotNull()).select(*_FILE_KEYS, reasons)
            changes = merge_archives(unpack_files(valid), valid, store, slugs)

            def build_log_entries() -> DataFrame:
                return log_entries(
                    store, changes.outcomes().drop("resource_id"), invalid
                )

            store.commit(changes.replace, changes.append | {LOG: build_log_entries})
    return build_file_report(store)


def merge_archive_folder(
    spark: SparkSession, folder: str, history_dir: str
) -> DataFrame:
    """Merge new files named `<slug>/<yyyy-MM-dd>[...].zip` and report on all processed files.

    Each dataset's files are merged in name order, each as a snapshot at midnight UTC on its date.
    Files that fail or don't match the pattern are logged with a reason and don't block the others.
    """
    day = try_to_date(regexp_extract("file_name", _DATED_NAME_PATTERN, 1))
    files = list_files(spark, folder).withColumns(
        {"slug": slug_of(col("subfolder")), "day": day}
    )
    return _merge_files(files, open_history(spark, history_dir))


def merge_archive_file(
    spark: SparkSession, path: str, slug: str, day: datetime.date, history_dir: str
) -> DataFrame:
    """Merge one archive as the dataset's snapshot for `day` and return the file report.

    Any file name is accepted. It is logged with a date prefix, so a name such as `latest.zip` can
    be reused on another day.
    """
    qualified_path = SharedPath(spark, path).qualified
    name = qualified_path.rpartition("/")[2]
    dated_name = name if name.startswith(day.isoformat()) else f"{day}_{name}"
    schema = "slug string, file_name string, path string, day date"
    file_df = spark.createDataFrame(
        [(slug, dated_name, qualified_path, day)], schema
    ).coalesce(1)
    return _merge_files(file_df, open_history(spark, history_dir))


def build_file_report(store: TableStore) -> DataFrame:
    """Return each processed file's `status`, run number, added row counts and days supplied.

    The status is 'merged', 'rejected' if the timetable failed validation, or the reason the file
    wasn't read.
    """
    reason = get("reasons", 0)
    was_unread = reason.isin(*FAILED_STATUSES, *_INVALID_PATH_REASONS)
    status = (
        when(col("merged"), "merged").when(was_unread, reason).otherwise("rejected")
    )
    files = log_with_days(store).filter(col("file_name").isNotNull())
    return files.select(
        *_FILE_KEYS, status.alias("status"), "run_no", *NEW_ROWS, "days_supplied"
    )
