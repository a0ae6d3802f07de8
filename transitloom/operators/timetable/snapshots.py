"""Snapshot selection and per-snapshot deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from transitloom.execution import materialize
from transitloom.operators.rows import keep_max_by_key, union_all
from transitloom.sources.gtfs import FILE_FIELDS, SNAPSHOT_KEYS, Feed


def list_snapshots(feed: Feed) -> DataFrame:
    """Return the distinct snapshots that have a record in any file."""
    return union_all(
        [feed.file(name).select(*SNAPSHOT_KEYS) for name in FILE_FIELDS]
    ).distinct()


def get_latest_snapshots(records: DataFrame) -> DataFrame:
    """Return each dataset's latest snapshot in `records` as a materialized table."""
    snapshots = records.select(*SNAPSHOT_KEYS).distinct()
    return materialize(keep_max_by_key(snapshots, ["slug"], ["snapshot_no"]))


def deduplicate_by_id(records: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Return the keys and `columns` of the first record per snapshot and non-null id."""
    records_with_id = records.filter(col(id_column).isNotNull())
    projected = records_with_id.select(*SNAPSHOT_KEYS, id_column, "line_no", *columns)
    return keep_max_by_key(
        projected, [*SNAPSHOT_KEYS, id_column], [-col("line_no")]
    ).drop("line_no")
