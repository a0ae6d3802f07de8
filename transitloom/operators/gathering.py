"""Collect large numbers of narrow rows into a short list per group.

With more than a few groups, Spark's `collect_list` sorts every row in a task along with its keys,
and that sort spills. Here each task pre-aggregates a bounded number of rows at a time into packed
lists, so only those lists are shuffled and sorted.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    flatten,
    sort_array,
    struct,
    transform,
)

from transitloom.execution import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_PACK = 16

# Takes a batch of group keys, all rows of those groups, and the group boundary offsets.
GroupTransform = Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], pa.RecordBatch]


def _pack_groups(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_PACK):
        rows = pa.concat_batches(chunk)
        indexed = pa.table(rows.select(keys)).append_column(
            "place", [np.arange(len(rows))]
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate(
            [("place", "list")]
        )
        indices = groups["place_list"].combine_chunks()
        packed = {name: groups[name].combine_chunks() for name in keys}
        for name in rows.schema.names[len(keys) :]:
            packed[name] = pa.ListArray.from_arrays(
                indices.offsets, rows[name].take(indices.values)
            )
        yield pa.record_batch(packed)


def _packed_schema(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> str:
    types = dict(df.dtypes)
    fields = [f"{key} {types[key]}" for key in keys] + [
        f"{c} array<{types[c]}>" for c in columns
    ]
    return ", ".join(fields)


def collect_sorted(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Collect each group into a struct array `output_col`, sorted by `columns` from left to right.

    Input rows may be in any order, but less data is shuffled when they are clustered by group.
    Partitioning `by` a subset of the keys lets a downstream step on that subset avoid a shuffle.
    """
    types = dict(df.dtypes)
    schema = _packed_schema(df, keys, columns)
    packed_df = df.select(*keys, *columns).mapInArrow(
        partial(_pack_groups, list(keys)), schema
    )
    unpacked = transform(
        collect_list(struct(*columns)),
        lambda packed: arrays_zip(*(packed[column] for column in columns)),
    )
    fields = ", ".join(f"{column} {types[column]}" for column in columns)
    rows = sort_array(flatten(unpacked)).cast(f"array<struct<{fields}>>")
    return (
        packed_df.repartition(*(by or keys)).groupBy(*keys).agg(rows.alias(output_col))
    )


def _sort_within_groups(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
    group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    labeled = rows.add_column(0, "_group", pa.array(group_ids))
    sort_keys = [(name, "ascending") for name in labeled.schema.names]
    return rows.take(
        pc.sort_indices(labeled, sort_keys=sort_keys, null_placement="at_start")
    )


def _combine_with_first(
    lists: pa.ListArray, combine: Callable[..., pa.Array]
) -> pa.Array:
    """Flatten the lists, combining each later integer with its list's first non-null value."""
    values = lists.flatten()
    if not pa.types.is_integer(values.type):
        return values
    valid_idx = np.flatnonzero(values.is_valid())
    is_first = (
        np.diff(lists.value_parent_indices().to_numpy()[valid_idx], prepend=-1) > 0
    )
    numbers = values.fill_null(0).to_numpy()
    bases = np.zeros_like(numbers)
    bases[valid_idx] = np.where(
        is_first, 0, numbers[valid_idx[is_first]][np.cumsum(is_first) - 1]
    )
    return combine(values, bases)


def _pack_offset_encoded(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack groups into sorted lists, offset-encoding integers so similar groups compress well."""
    for packed in _pack_groups(keys, batches):
        columns, encoded = packed.schema.names[len(keys) :], packed.select(keys)
        offsets = packed[columns[0]].offsets
        rows = pa.record_batch({name: packed[name].flatten() for name in columns})
        for name, values in zip(
            columns, _sort_within_groups(rows, offsets.to_numpy()).columns
        ):
            deltas = _combine_with_first(
                pa.ListArray.from_arrays(offsets, values), pc.subtract
            )
            encoded = encoded.append_column(
                name, pa.ListArray.from_arrays(offsets, deltas)
            )
        yield encoded


def _rebatch_by_group(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so no group is split, yielding each batch with its group boundaries."""
    remainder = []
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        combined = pa.concat_batches([*remainder, batch])
        run_ends = [pc.run_end_encode(combined[key]).run_ends for key in keys]
        boundaries = np.unique(np.concatenate([[0], *run_ends]))
        if next_batch is not None:
            boundaries = boundaries[:-1]
        if boundaries[-1]:
            yield combined[: boundaries[-1]], boundaries
        remainder = [combined[boundaries[-1] :]]


def _groups_to_lists(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in _rebatch_by_group(keys, batches):
        groups = rows.select(keys).take(offsets[:-1])
        list_offsets = pa.array(offsets, pa.int32())
        sorted_rows = _sort_within_groups(rows.drop_columns(keys), offsets)
        for name in sorted_rows.schema.names:
            groups = groups.append_column(
                name, pa.ListArray.from_arrays(list_offsets, sorted_rows[name])
            )
        yield groups


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group with a list for each column, ordered as in `collect_sorted`.

    Use this when a join has scattered groups across all tasks, so packing would give one-row lists.
    """
    sorted_df = (
        df.select(*keys, *columns).repartition(*keys).sortWithinPartitions(*keys)
    )
    return sorted_df.mapInArrow(
        partial(_groups_to_lists, list(keys)), _packed_schema(df, keys, columns)
    )


def _unpack_and_apply(
    keys: list[str],
    columns: list[str],
    step: GroupTransform,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for packed, boundaries in _rebatch_by_group(keys, batches):
        lengths = packed[columns[0]].value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])[boundaries]
        rows = pa.record_batch(
            {name: _combine_with_first(packed[name], pc.add) for name in columns}
        )
        yield step(
            packed.select(keys).take(boundaries[:-1]),
            _sort_within_groups(rows, offsets),
            offsets,
        )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    step: GroupTransform,
    output_schema: str,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `step` to batches of complete groups, with rows ordered as in `collect_sorted`.

    `step` returns the keys and `output_schema` columns. Groups are partitioned `by` key expressions.
    """
    schema = _packed_schema(df, keys, columns)
    packed_df = df.select(*keys, *columns).mapInArrow(
        partial(_pack_offset_encoded, list(keys)), schema
    )
    sorted_df = packed_df.repartition(*(by or keys)).sortWithinPartitions(*keys)
    unpack = partial(_unpack_and_apply, list(keys), list(columns), step)
    return sorted_df.mapInArrow(
        unpack, f"{_packed_schema(df, keys, [])}, {output_schema}"
    )
