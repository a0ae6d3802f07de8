"""Helpers to deduplicate, join and aggregate rows, with nulls treated as ordinary values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from transitloom.execution import materialize


def keep_max_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the full row with the highest `order_by` value for each key; nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    )
    return max_rows.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from the left side."""
    aliases = {name: f"_other_{name}" for name in keys}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result = dfs[0]
    for df in dfs[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def collect_sorted_structs(*columns: Column | str) -> Column:
    """Aggregate a group into an array of structs, sorted by the columns from left to right."""
    return sort_array(collect_list(struct(*columns)))


def collect_sorted_set(column: Column | str) -> Column:
    """Aggregate a group into a sorted array of its distinct non-null values."""
    return sort_array(collect_set(column))


def set_fingerprint(column: str, over: WindowSpec | None = None) -> Column:
    """Compute a 128-bit, order-independent hash of the non-null values in a group or window.

    The values must be distinct.
    """
    is_not_null = col(column).isNotNull()
    hashes = [
        bit_xor(when(is_not_null, xxhash64(lit(seed), column))) for seed in (0, 1)
    ]
    return struct(
        *(hash_col if over is None else hash_col.over(over) for hash_col in hashes)
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without sending a whole group to one task.

    The aggregates are materialized first because Spark's skew join optimization only applies
    when both sides are plain shuffles.
    """
    return df.join(materialize(df.groupBy(*keys).agg(*aggregates)), list(keys))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `limit` rows and oversized groups (None if there are none).

    `df` is scanned several times, so it should be materialized.
    """
    oversized = df.groupBy(*keys).count().filter(col("count") > limit).select(*keys)
    if oversized.isEmpty():
        return df, None
    oversized = materialize(oversized)
    return df.join(oversized, list(keys), "left_anti"), df.join(
        oversized, list(keys), "left_semi"
    )
