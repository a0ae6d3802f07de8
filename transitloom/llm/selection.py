"""Distributed selection: find the k-th smallest key without a global sort or shuffle.

Each partition reports the median of its remaining keys. The median of those medians, weighted by
key count, has at least a quarter of all remaining keys on either side, and one side is discarded
(Saukas and Song, "Efficient selection algorithms on distributed memory computers", 1998). Each
iteration collects at most three keys to the driver per block of about a million.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

Key = tuple[int, ...]

_BELOW, _EQUAL, _ABOVE = range(3)
_BLOCK_KEYS = 1 << 20
_MEDIAN_SCHEMA = pa.schema(
    {"side": pa.int32(), "median": pa.list_(pa.int64()), "size": pa.int64()}
)


class Pivot(NamedTuple):
    """A pivot key and the number of candidate keys `remaining` when it was chosen."""

    key: Key
    remaining: int


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < _BLOCK_KEYS
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        yield np.column_stack(columns)[np.lexsort(columns[::-1])]


def _side_medians(
    pivot: Key, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the median and count of each block's keys below, equal to and above the pivot.

    Computing the medians along with the counts keeps each iteration to a single pass.
    """
    for keys in _sorted_blocks(batches):
        split_points = [
            search(keys, pivot, key=tuple) for search in (bisect_left, bisect_right)
        ]
        medians = [
            {"side": side, "median": part[len(part) // 2].tolist(), "size": len(part)}
            for side, part in enumerate(np.split(keys, split_points))
            if len(part)
        ]
        yield pa.RecordBatch.from_pylist(medians, _MEDIAN_SCHEMA)


def weighted_median(weighted_keys: list[tuple[Key, int]]) -> Key:
    """Return the smallest key whose cumulative weight is at least half the total."""
    sorted_pairs = sorted(weighted_keys)
    cum_weights = list(accumulate(weight for _, weight in sorted_pairs))
    return sorted_pairs[bisect_left(cum_weights, (cum_weights[-1] + 1) // 2)][0]


def key_columns(keys: DataFrame, key: Key) -> tuple[Column, Column]:
    """Return the row's key and the literal `key` as comparable array columns."""
    return array(*keys.columns), lit(list(key)).cast("array<bigint>")


def iter_pivots(keys: DataFrame, rank: int) -> Iterator[Pivot]:
    """Yield the pivot of each iteration. The last one is the key at `rank` (1-based).

    A row's key consists of all its columns in order, which must be non-null bigints. Duplicate keys
    are allowed. The table is scanned once per iteration, so it should be materialized; if its files
    are sorted, later iterations skip nearly all of the data.
    """
    first_col, pivot = col(keys.columns[0]), ()
    lower_filter = upper_filter = lit(True)
    while True:
        remaining_df = keys.filter(lower_filter & upper_filter)
        medians_df = remaining_df.mapInArrow(
            partial(_side_medians, pivot), "side int, median array<bigint>, size bigint"
        )
        medians_by_side = [[], [], []]
        for side, median, size in medians_df.collect():
            medians_by_side[side].append((tuple(median), size))
        n_below, n_equal, n_above = (
            sum(size for _, size in side) for side in medians_by_side
        )
        if not 1 <= rank <= n_below + n_equal + n_above:
            raise ValueError("The table has no key at that rank.")
        if n_below < rank <= n_below + n_equal:
            return
        row_key, pivot_key = key_columns(keys, pivot)
        if rank <= n_below:
            side, upper_filter = _BELOW, (first_col <= pivot[0]) & (row_key < pivot_key)
        else:
            side, rank = _ABOVE, rank - n_below - n_equal
            lower_filter = (
                (first_col >= pivot[0]) & (row_key > pivot_key)
                if pivot
                else lower_filter
            )
        pivot = weighted_median(medians_by_side[side])
        yield Pivot(pivot, n_below if side == _BELOW else n_above)


def key_at_rank(keys: DataFrame, rank: int) -> Key:
    """Return the key at `rank` in sorted order. See `iter_pivots` for input requirements."""
    *_, last_pivot = iter_pivots(keys, rank)
    return last_pivot.key
