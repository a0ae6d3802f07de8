"""Skew-resistant running totals, row numbers and as-of joins.

A window processes each group in one task, and one dataset or line can hold a third of all rows.
These operators range-partition the rows by sort order and apply the window within each partition.
Groups that span partitions are then combined with the aggregates of their preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from transitloom.execution import materialize
from transitloom.operators.rows import join_null_safe


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named cumulative sums, maxima and minima per group, including the current row.

    Summed values must not be null.
    """
    sums, maxima, minima = sums or {}, maxima or {}, minima or {}
    aggs = [(name, F.sum, value) for name, value in sums.items()]
    aggs += [(name, F.max, value) for name, value in maxima.items()]
    aggs += [(name, F.min, value) for name, value in minima.items()]

    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Range boundaries are sampled, so materialize to keep partition IDs stable downstream.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {name: agg_fn(value).over(running_window) for name, agg_fn, value in aggs}
        )
    )
    if len(partitioned.inputFiles()) <= 1:
        return partitioned.drop("_slice")

    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = materialize(
        partitioned.groupBy(*keys, "_slice")
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in aggs))
        .select(
            *keys,
            "_slice",
            count("*").over(preceding).alias("_earlier_slices"),
            struct(
                *(agg_fn(name).over(preceding).alias(name) for name, agg_fn, _ in aggs)
            ).alias("_carried"),
        )
        .filter(col("_earlier_slices") > 0)
    )
    # Broadcasts at most one row per partition: only its first group can start in an earlier one.
    joined = join_null_safe(
        partitioned, broadcast(prefix_totals), [*keys, "_slice"], "left"
    )
    merged_totals = {name: col(name) + zeroifnull(f"_carried.{name}") for name in sums}
    merged_totals |= {name: greatest(name, f"_carried.{name}") for name in maxima}
    merged_totals |= {name: least(name, f"_carried.{name}") for name in minima}
    return joined.withColumns(merged_totals).drop(
        "_slice", "_earlier_slices", "_carried"
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Add a bigint column `name` with consecutive row numbers per group, beginning at `start`."""
    numbered = running_totals(df, keys, order_by, sums={name: lit(1)})
    return numbered.withColumn(name, col(name) + (start - 1))


def with_next_event(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_col: str,
) -> DataFrame:
    """Forward as-of join each left row to its group's earliest event at or after `time_col`.

    `event_col` is a struct whose first field is the event time; its other fields break ties. Rows
    with a null `time_col` get no match. Both inputs are unioned and scanned in descending time
    order, which avoids a range join.
    """
    time = col(event_col)[events.schema[event_col].dataType.names[0]]
    is_left = col(event_col).isNull()
    combined = left.unionByName(
        events.select(*keys, event_col), allowMissingColumns=True
    )
    order_by = [
        coalesce(time, time_col).desc_nulls_first(),
        is_left,
        xxhash64(*left.columns),
    ]
    backfilled = running_totals(
        combined, keys, order_by, minima={"_next": col(event_col)}
    )
    return backfilled.filter(is_left).select(
        *left.columns, col("_next").alias(event_col)
    )
