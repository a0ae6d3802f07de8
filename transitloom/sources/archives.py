"""Timetable archive readers. Tasks only unzip and split CSV; Spark casts and validates cells."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    when,
    zeroifnull,
)

from transitloom.execution import (
    broadcast_if_small,
    materialize,
    register_pickle_by_value,
    repartition_if_underparallelized,
)
from transitloom.functions.codes import UNKNOWN_CODE
from transitloom.functions.numbers import parse_double, parse_int
from transitloom.sources import unzip
from transitloom.sources.gtfs import FILE_FIELDS, SNAPSHOT_KEYS, Feed
from transitloom.sources.task_files import stream_rows

register_pickle_by_value(unzip)

_PARSERS = {
    "string": lambda text: nullif(text, lit("")),
    "int": parse_int,
    "double": parse_double,
}
_UNPACKED_SCHEMA = (
    "resource_id bigint, file string, line_no bigint, cells array<string>"
)
_DECLARED_COLUMNS = {
    file: [field.name for field in fields] for file, fields in FILE_FIELDS.items()
}


def unpack_archives(
    archives: DataFrame,
    files: Iterable[str] = tuple(FILE_FIELDS),
    as_published: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one row (`resource_id`, `file`, `line_no`, `cells`) per CSV record in `files`.

    Each file is read from the first archive member with a matching name suffix. Line 0 holds the
    header. Cells follow the declared column order, or the header order if `as_published` is set.
    A corrupt archive produces an error row with a null `file` and the error as its only cell.
    Each file is decompressed only once, so records may precede the error row; use
    `drop_corrupt_archive_records` to remove them. `only` limits processing to its resource IDs.
    """
    columns_by_file = {
        file: None if as_published else _DECLARED_COLUMNS[file] for file in files
    }
    payloads = repartition_if_underparallelized(
        archives.select("resource_id", "archive"), "resource_id"
    )
    if only is not None:
        selected_ids = broadcast_if_small(only.select("resource_id"))
        payloads = payloads.join(selected_ids, "resource_id", "left_semi")
    return payloads.mapInArrow(
        partial(unzip.split_archives, list(FILE_FIELDS), columns_by_file),
        _UNPACKED_SCHEMA,
    )


def unpack_files(archives: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """Unpack archives like `unpack_archives`, reading each `resource_id` from its `path`.

    Tasks are sized from the ZIP directories to process about `task_bytes` of CSV each. Each member
    is streamed by a task that reads only its byte range, so an entire archive is never loaded
    into a row or a task.
    """
    archive_paths = repartition_if_underparallelized(
        archives.select("resource_id", "path"), "resource_id"
    )
    member_schema = "resource_id bigint, path string, file string, size bigint"
    members = materialize(
        stream_rows(
            archive_paths, partial(unzip.list_members, list(FILE_FIELDS)), member_schema
        )
    )
    member_count, total_bytes = members.agg(
        count("*"), zeroifnull(F.sum("size"))
    ).first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(total_bytes // task_bytes, member_count), parallelism)
    repartitioned = members.drop("size").repartition(
        num_partitions, "resource_id", "file"
    )
    return repartitioned.mapInArrow(
        partial(unzip.split_members, _DECLARED_COLUMNS), _UNPACKED_SCHEMA
    )


def drop_corrupt_archive_records(unpacked: DataFrame) -> DataFrame:
    """Drop corrupt archives' rows except the error row (null `file`). Scans `unpacked` twice."""
    is_error = col("file").isNull()
    corrupt_ids = unpacked.filter(is_error).select(col("resource_id").alias("damaged"))
    return unpacked.join(
        corrupt_ids, (col("resource_id") == col("damaged")) & ~is_error, "left_anti"
    )


def is_header() -> Column:
    """Return a predicate that matches header rows in unpacked data."""
    return col("line_no") == unzip.HEADER_LINE


def filter_file_records(unpacked: DataFrame, file: str) -> DataFrame:
    """Return the unpacked records of one file, excluding headers."""
    return unpacked.filter((col("file") == file) & ~is_header())


def write_unpacked(unpacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize unpacked rows to scratch storage and return (all rows, data records only).

    Cells must follow the declared columns. Each cell of a record is stored in its own column so
    that readers benefit from column pruning.
    """
    is_record = ~is_header()
    indices = range(max(map(len, FILE_FIELDS.values())))
    cell_columns = {
        f"cell_{index}": when(is_record, get("cells", index)) for index in indices
    }
    non_record_cells = when(is_record, None).otherwise(col("cells"))
    materialized = materialize(
        unpacked.withColumns(cell_columns | {"cells": non_record_cells}),
        partition_by="file",
    )
    all_rows = materialized.withColumn("cells", coalesce("cells", array(*cell_columns)))
    records = materialized.filter(is_record).withColumn("cells", array(*cell_columns))
    return all_rows.drop(*cell_columns), records.drop(*cell_columns)


def raw_cells(file: str) -> dict[str, Column]:
    """Map column names to raw strings: '' for an empty cell, null if the file lacks the column."""
    return {
        field.name: get("cells", index) for index, field in enumerate(FILE_FIELDS[file])
    }


def typed_cells(file: str) -> dict[str, Column]:
    """Map column names to values of their declared types: null if missing, empty or unparseable."""
    raw_columns = raw_cells(file)
    return {
        field.name: _PARSERS[field.kind](raw_columns[field.name])
        for field in FILE_FIELDS[file]
    }


def build_archive_feed(unpacked: DataFrame, snapshots: DataFrame) -> Feed:
    """Build a typed feed from the archives listed in `snapshots`, adding their `SNAPSHOT_KEYS`."""
    snapshots = broadcast_if_small(snapshots.select("resource_id", *SNAPSHOT_KEYS))

    def load_table(file: str) -> DataFrame:
        typed_columns = typed_cells(file)
        if file == "trips":
            # Distinguish a missing column (no bike information) from an empty cell ('unknown').
            when_missing = when(raw_cells(file)["bikes_allowed"].isNull(), UNKNOWN_CODE)
            typed_columns["bikes_allowed"] = when_missing.otherwise(
                typed_columns["bikes_allowed"]
            )
        records = filter_file_records(unpacked, file).withColumns(typed_columns)
        return records.join(snapshots, "resource_id").select(
            *SNAPSHOT_KEYS, "line_no", *typed_columns
        )

    return Feed(unpacked.sparkSession, load_table)
