"""Identify new catalog archives for incremental ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from transitloom.functions.clock import parse_instant, utc_date
from transitloom.operators.ordered import number_rows

TRANSIT_DATASET_TYPE = "public-transit"
TIMETABLE_FORMAT = "GTFS"


def timetable_resources(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows whose payload is a GTFS timetable."""
    return catalog.filter(col("payload_format") == TIMETABLE_FORMAT)


def _filter_after_watermark(resources: DataFrame, column: str) -> DataFrame:
    timestamp = col(column)
    watermark = col("watermark")
    return resources.filter(
        timestamp.isNotNull() & (watermark.isNull() | (timestamp > watermark))
    )


def stale_resources(
    catalog: DataFrame, watermarks: DataFrame | None = None
) -> DataFrame:
    """Return the timetable resources of transit datasets updated after their `watermark`.

    The watermark is the later of the row's `last_update` and the dataset's entry in `watermarks`.
    """
    resources = timetable_resources(catalog).filter(
        col("dataset_type") == TRANSIT_DATASET_TYPE
    )
    watermark = parse_instant(col("last_update"))
    if watermarks is not None:
        resources = resources.join(watermarks, "slug", "left")
        watermark = greatest(watermark, "watermark")
    return _filter_after_watermark(
        resources.withColumn("watermark", watermark), "dataset_updated"
    )


def pending_snapshots(stale: DataFrame) -> DataFrame:
    """Return the stale resources published after the watermark, numbered in merge order."""
    pending = _filter_after_watermark(stale, "updated_at").select(
        "resource_id",
        "slug",
        "updated_at",
        utc_date("updated_at").alias("snapshot_date"),
    )
    numbered = number_rows(
        pending, ["slug"], ["updated_at", "resource_id"], "merge_order", 1
    )
    return numbered.withColumn("merge_order", col("merge_order").cast("int"))
