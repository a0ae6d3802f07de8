"""Versioned tables in which each distinct version of an entity has a stable integer surrogate key.

During a merge, each version carries the `snapshot_no` that introduced it. Versions read from the
store carry `STORED_SENTINEL`, which sorts before every snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    call_function,
    col,
    count,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from transitloom.execution import materialize
from transitloom.operators.rows import join_null_safe, collect_sorted_structs, union_all

STORED_SENTINEL = -(2**63)


def find_new_versions(
    rows: DataFrame, stored: DataFrame, attributes: Sequence[str], order: str
) -> DataFrame:
    """Return the first occurrence, by snapshot then `order`, of each attribute set not stored."""
    version_keys = ["slug", *attributes]
    first_occurrences = rows.groupBy(*version_keys).agg(
        F.min(struct("snapshot_no", order, "snapshot_at")).alias("first")
    )
    return join_null_safe(
        first_occurrences.select(*version_keys, "first.*"),
        stored,
        version_keys,
        "left_anti",
    )


def append_versions(
    stored: DataFrame, new_versions: DataFrame, id_column: str, order: Sequence[str]
) -> DataFrame:
    """Append `new_versions` to `stored`, assigning sequential ids after each dataset's max id."""
    sort_keys = ["slug", "snapshot_no", *order]
    # Range partition boundaries are sampled, so materialize before anything depends on them.
    partitioned = materialize(
        new_versions.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("slug", "_slice").agg(
        count("*").alias("ids"), F.min("_place").alias("first_place")
    )
    # A dataset's stored versions act as one partition, which sorts first as its `_slice` is null.
    stored_id_counts = stored.groupBy("slug").agg((F.max(id_column) + 1).alias("ids"))
    cumulative_count = F.sum("ids").over(Window.partitionBy("slug").orderBy("_slice"))
    offset = (cumulative_count - col("ids") - col("first_place")).alias("_shift")
    offsets = materialize(
        union_all([partition_stats, stored_id_counts]).select("slug", "_slice", offset)
    )
    # The broadcast holds one row per dataset, plus at most one per partition boundary.
    offsets = broadcast(offsets.filter(isnotnull("_slice")))
    versions_with_ids = join_null_safe(
        partitioned, offsets, ["slug", "_slice"], "left"
    ).withColumns(
        {id_column: col("_place") + col("_shift"), "first_seen": col("snapshot_at")}
    )
    return stored.unionByName(versions_with_ids.select(*stored.columns))


def merge_versions(
    rows: DataFrame,
    stored: DataFrame,
    id_column: str,
    attributes: Sequence[str],
    order: str,
) -> DataFrame:
    """Append one version per new attribute set to `stored`, in order of first occurrence."""
    return append_versions(
        stored, find_new_versions(rows, stored, attributes, order), id_column, [order]
    )


def with_version_id(
    rows: DataFrame, versions: DataFrame, id_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Add the matching version id to each row using a null-safe join on all attributes."""
    version_keys = ["slug", *attributes]
    return join_null_safe(rows, versions.select(*version_keys, id_column), version_keys)


def build_id_periods(
    versions: DataFrame, original_id: str, id_column: str
) -> DataFrame:
    """Build one row per source id, with its `history_ids` and their starting snapshots (`since`).

    Only the highest history id per snapshot is kept, and all stored versions count as one snapshot.
    Array length is therefore at most the number of the dataset's snapshots in the merge, plus one.
    """
    return (
        versions.select("slug", original_id, id_column, "snapshot_no")
        .toDF("slug", "original_id", "history_id", "since")
        .filter(col("original_id").isNotNull())
        .repartition("original_id", "slug")
        .groupBy("original_id", "slug", "since")
        .agg(F.max("history_id").alias("history_ids"))
        .groupBy("original_id", "slug")
        .agg(collect_sorted_structs("since", "history_ids").alias("periods"))
        .select("slug", "original_id", "periods.since", "periods.history_ids")
    )


def _binary_search_floor(sorted_array: Column, target: Column) -> Column:
    """Binary search for the index of the last element <= `target`, or -1 if there is none."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_index) <= target, next_index).otherwise(
            index
        )

    exponents = sequence(length(F.bin(array_size(sorted_array))) - 1, lit(0), lit(-1))
    last_index = array_size(sorted_array) - 1
    # Fast path: most ids do not change after the target snapshot, so they need no search.
    skip_search = sorted_array.isNull() | (get(sorted_array, last_index) <= target)
    return when(skip_search, last_index).otherwise(
        aggregate(exponents, lit(-1), advance)
    )


def resolve_history_ids(
    rows: DataFrame, column: str, periods: DataFrame, look_ahead: bool = False
) -> DataFrame:
    """Replace the source id in `column` with its history id as of the row's snapshot.

    An id unknown at that snapshot resolves to null or, with `look_ahead`, to its first later
    history id. The join matches at most one row of `periods`, so id changes cause no fan-out.
    """
    as_of = col("snapshot_no")
    period = col("period")
    if look_ahead:
        as_of = greatest(as_of, get(period["since"], 0))
    join_condition = (col(column) == period["original_id"]) & (
        col("slug") == period["slug"]
    )
    joined = rows.join(
        periods.select(struct("*").alias("period")), join_condition, "left"
    )
    history_id = get(
        period["history_ids"], _binary_search_floor(period["since"], as_of)
    )
    return joined.withColumn(column, history_id).drop("period")
