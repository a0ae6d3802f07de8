"""Change detection between consecutive snapshots of a dataset."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from transitloom.operators.rows import union_all
from transitloom.operators.timetable.snapshots import deduplicate_by_id
from transitloom.sources.gtfs import FILE_FIELDS, SNAPSHOT_KEYS, Feed


def _attribute_columns(file: str, id_column: str) -> list[str]:
    return [field.name for field in FILE_FIELDS[file] if field.name != id_column]


def _listing_counts(records: DataFrame, entity: str) -> DataFrame:
    """Count each snapshot's ids, grouped by the snapshot they last appeared in (`listed_at`)."""
    id_column = f"{entity}_id"
    attributes = struct(*_attribute_columns(f"{entity}s", id_column))
    id_window = Window.partitionBy("slug", id_column).orderBy("snapshot_at")
    return (
        records.groupBy("slug", "snapshot_at", id_column)
        .agg(min_by(attributes, "line_no").alias("values"))
        .withColumns(
            {
                "listed_at": lag("snapshot_at").over(id_window),
                "same": lag("values").over(id_window) == col("values"),
            }
        )
        .groupBy("slug", "snapshot_at", "listed_at")
        .agg(
            lit(entity).alias("entity"),
            count(id_column).alias("ids"),
            count(when(col("same"), col(id_column))).alias("same_ids"),
        )
    )


def snapshot_changes(feed: Feed) -> DataFrame:
    """Count the added, removed, changed and unchanged stops, routes and trips per snapshot."""
    counts = union_all(
        [
            _listing_counts(feed.stops, "stop"),
            _listing_counts(feed.routes, "route"),
            _listing_counts(feed.trips, "trip"),
        ]
    )
    snapshot_window = Window.partitionBy("slug", "entity").orderBy(
        unix_micros("snapshot_at")
    )
    previous_at = F.max("snapshot_at").over(
        snapshot_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_retained = col("listed_at") == col("previous_at")
    totals = (
        counts.withColumn("previous_at", previous_at)
        .groupBy("slug", "snapshot_at", "entity", "previous_at")
        .agg(
            F.sum("ids").alias("ids"),
            F.sum(when(is_retained, col("ids")).otherwise(0)).alias("kept"),
            F.sum(when(is_retained, col("same_ids")).otherwise(0)).alias("unchanged"),
        )
    )
    return totals.select(
        "slug",
        "snapshot_at",
        "entity",
        "previous_at",
        (col("ids") - col("kept")).alias("added"),
        (lag("ids", default=0).over(snapshot_window) - col("kept")).alias("removed"),
        (col("kept") - col("unchanged")).alias("changed"),
        "unchanged",
    )


def stop_validity_periods(stops: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots of an unchanged stop into periods for as-of lookups."""
    attributes = _attribute_columns("stops", "stop_id")
    # This window has only one row per snapshot, regardless of dataset size.
    snapshot_window = Window.partitionBy("slug").orderBy("snapshot_no")
    snapshots = (
        stops.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumns(
            {
                "place": row_number().over(snapshot_window),
                "next_at": lead("snapshot_at").over(snapshot_window),
            }
        )
    )
    # Gaps and islands: the difference between the two row numbers is constant within a run.
    version_window = Window.partitionBy("slug", "stop_id", *attributes).orderBy("place")
    return (
        deduplicate_by_id(stops, "stop_id", *attributes)
        .join(snapshots, SNAPSHOT_KEYS)
        .withColumn("run", col("place") - row_number().over(version_window))
        .groupBy("slug", "stop_id", *attributes, "run")
        .agg(
            F.min("snapshot_at").alias("valid_from"),
            max_by("next_at", "place").alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .select("slug", "stop_id", "valid_from", "valid_to", *attributes, "snapshots")
    )
