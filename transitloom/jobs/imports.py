"""Import folders of daily files into the real-time collectors' store.

Each import is a single commit that also updates a file log. The log records each file's size and
modification time, a `reason` if it was skipped, and the `run_no` that last stored its rows or, if
none has, first discovered it. Files unchanged since their import aren't read again. Unreadable
files leave stored data untouched and are retried on the next run.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, transform

from transitloom.execution import scratch_scope
from transitloom.functions.clock import parse_instant
from transitloom.jobs.collectors import (
    CALL_FILES,
    CALLS,
    DISRUPTION_FILES,
    DISRUPTIONS,
    QUARANTINED_DISRUPTIONS,
    merge_imported_days,
    open_daily_store,
    get_invalid_observations,
)
from transitloom.sources.daily_files import (
    DailyFile,
    list_daily_files,
    read_daily_files,
)
from transitloom.sources.responses import SECTION_SCHEMA, SEVERITY_SCHEMA
from transitloom.sources.store import TableStore
from transitloom.sources.tables import CALL_FILE_SCHEMA

log = logging.getLogger(__name__)

_FILE_LOG_SCHEMA = """
    file_name string, size bigint, modified_ms bigint, file_date date, reason string, run_no int"""
_DISRUPTION_FILE_SCHEMA = f"""
    id string, line string, `start` timestamp_ntz, `end` timestamp_ntz, cause string,
    category string, severity {SEVERITY_SCHEMA}, tags array<string>, title string, message string,
    from_to array<{SECTION_SCHEMA}>"""

# Callback that commits the rows for the given dates together with the file log.
_Commit = Callable[[DataFrame, set[str], DataFrame], None]


def _import_files(
    store: TableStore,
    folder: str,
    prefix: str,
    schema: str,
    keys: list[str],
    log_table: str,
    commit: _Commit,
) -> None:
    spark, logged = store.spark, {}
    for *fields, run_no in store.read(log_table, if_missing=_FILE_LOG_SCHEMA).collect():
        logged[DailyFile(*fields)] = run_no
    changed = [
        file for file in list_daily_files(spark, folder, prefix) if file not in logged
    ]
    with scratch_scope(spark):
        names_to_read = {file.file_name for file in changed if file.reason is None}
        df, unreadable = read_daily_files(spark, folder, names_to_read, schema, keys)
        checked = {
            file._replace(reason="unreadable") if file.file_name in unreadable else file
            for file in changed
        }
        log_updates = checked - logged.keys()
        if not log_updates and log_table in store:
            return
        entries = {file.file_name: (*file, run_no) for file, run_no in logged.items()}
        for file in log_updates:
            previous = entries.get(file.file_name) if file.reason else None
            entries[file.file_name] = (
                *file,
                previous[-1] if previous else store.commits + 1,
            )
        dates = {
            file.file_date.isoformat() for file in log_updates if file.reason is None
        }
        commit(
            df, dates, spark.createDataFrame(list(entries.values()), _FILE_LOG_SCHEMA)
        )
    for file in sorted(file for file in log_updates if file.reason):
        log.warning("Left out the %s file %s/%s", file.reason, folder, file.file_name)


def import_call_files(spark: SparkSession, folder: str, store_dir: str) -> TableStore:
    """Import files named `yyyy-MM-dd.parquet`, preserving duplicate rows and keys.

    A new or modified file replaces the rows previously imported for its date. Polled calls are
    retained and take precedence over imported ones. Files are logged in the `call_files` table.
    """
    store = open_daily_store(spark, store_dir)

    def commit(df: DataFrame, dates: set[str], file_log: DataFrame) -> None:
        store.commit(
            {CALLS: merge_imported_days(df, store, dates), CALL_FILES: file_log},
            emptied=dates,
        )

    _import_files(
        store,
        folder,
        "",
        CALL_FILE_SCHEMA,
        ["journey_ref", "stop_ref"],
        CALL_FILES,
        commit,
    )
    return store


def _to_observations(df: DataFrame, run_no: int) -> DataFrame:
    """Convert imported rows to the store's schema. Polled rows and earlier imports win ties."""

    def parse_timestamp(col_name: str) -> Column:
        return parse_instant(col(col_name).cast("string"))

    def rename_section_fields(section: Column) -> Column:
        return struct(
            section["from"].alias("from_stop"), section["to"].alias("to_stop")
        )

    return df.select(
        "file_date",
        lit(None).cast("bigint").alias("response_id"),
        lit(-run_no).alias("disruption_no"),
        "id",
        "line",
        parse_timestamp("start").alias("start_time"),
        parse_timestamp("end").alias("end_time"),
        *("cause", "category", "severity", "tags", "title", "message"),
        transform("from_to", rename_section_fields).alias("from_to"),
        parse_timestamp("end").alias("first_seen"),
    )


def import_disruption_files(
    spark: SparkSession, folder: str, store_dir: str
) -> TableStore:
    """Upsert files named `traffic-yyyy-MM-dd.parquet`, whose timestamps are timezone-naive UTC.

    For each date and ID, the entire row with the latest `end_time` is kept. Ties keep the stored
    row, so reimporting never reverts data collected since. Imported rows have no `response_id`.
    Rows without an ID are quarantined. Files are logged in the `disruption_files` table.
    """
    store = open_daily_store(spark, store_dir)

    def commit(df: DataFrame, _: set[str], file_log: DataFrame) -> None:
        observations = _to_observations(df, store.commits + 1)
        tables = {
            DISRUPTIONS: observations.filter(col("id").isNotNull()),
            QUARANTINED_DISRUPTIONS: get_invalid_observations(
                observations.withColumn("fault", lit(None))
            ),
        }
        store.commit({DISRUPTION_FILES: file_log}, tables)

    keys = ["id", "end"]
    _import_files(
        store,
        folder,
        "traffic-",
        _DISRUPTION_FILE_SCHEMA,
        keys,
        DISRUPTION_FILES,
        commit,
    )
    return store
