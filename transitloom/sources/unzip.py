"""Executor-side parsing of the CSV files in ZIP archives into records of raw cells."""

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitloom.sources.task_files import Rows, open_seekable

HEADER_LINE = 0

_CELLS_TYPE = pa.list_(pa.string())
_SCHEMA = pa.schema(
    {
        "resource_id": pa.int64(),
        "file": pa.string(),
        "line_no": pa.int64(),
        "cells": _CELLS_TYPE,
    }
)
_FILL_VALUES = pa.array(["", None])
_BATCH_RECORDS = 8192
_CHUNK_CHARACTERS = 1 << 20

# Exceptions raised by truncated, corrupt or encrypted archives and by undecodable text.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Columns = Sequence[str] | None
Batches = Iterator[pa.RecordBatch]
# A block of consecutive records: (resource ID, file, first line number, cells).
_RecordBlock = tuple[int, str | None, int, pa.ListArray]


def _find_first_entries(
    archive: zipfile.ZipFile, files: Iterable[str]
) -> dict[str, zipfile.ZipInfo]:
    entries = {}
    for entry in archive.infolist():
        for file in files:
            if entry.filename.endswith(f"{file}.txt"):
                entries.setdefault(file, entry)
    return entries


def _parse_quoted_records(
    block: str, remaining_text: io.TextIOWrapper
) -> Iterator[list[str]]:
    """Parse the records that start in `block`; a quoted newline may extend the last one past it."""
    lines = io.StringIO(block, newline="")
    reader = csv.reader(chain(lines, iter(remaining_text.readline, "")))
    while lines.tell() < len(block):
        yield next(reader)


def _parse_csv_blocks(text: io.TextIOWrapper) -> Iterator[pa.ListArray]:
    """Parse non-empty lines into cells block by block, using Arrow for blocks without quotes."""
    while block := text.read(_CHUNK_CHARACTERS) + text.readline():
        if '"' in block:
            yield pa.array(
                filter(None, _parse_quoted_records(block, text)), _CELLS_TYPE
            )
        elif lines := list(filter(None, block.replace("\r", "\n").split("\n"))):
            yield pc.split_pattern(pa.array(lines, pa.string()), ",")


def _select_cells(records: pa.ListArray, column_indices: np.ndarray) -> pa.ListArray:
    """Select each record's cells by index: '' if the record is too short, null for index -1."""
    cells = pa.concat_arrays([records.values, _FILL_VALUES])
    offsets = records.offsets.to_numpy()[:, None]
    flat_indices = offsets[:-1] + column_indices
    take_indices = np.where(flat_indices < offsets[1:], flat_indices, len(cells) - 2)
    take_indices[:, column_indices < 0] = len(cells) - 1
    output_offsets = np.arange(len(offsets), dtype=np.int32) * len(column_indices)
    return pa.ListArray.from_arrays(output_offsets, cells.take(take_indices.ravel()))


def _project_columns(
    blocks: Iterator[pa.ListArray], columns: Columns
) -> Iterator[pa.ListArray]:
    """Yield the deduplicated header, then the records projected to `columns` in that order."""
    first_block = next(blocks, pa.array([[]], _CELLS_TYPE))
    header = first_block[0].as_py()
    names = list(dict.fromkeys(header))
    yield pa.array([names], _CELLS_TYPE)
    column_indices = [
        header.index(name) if name in header else -1 for name in columns or names
    ]
    for records in filter(len, chain([first_block[1:]], blocks)):
        yield _select_cells(records, np.array(column_indices))


def _read_archive_blocks(
    resource_id: int,
    source: BinaryIO,
    files: Iterable[str],
    wanted: Mapping[str, Columns],
) -> Iterator[_RecordBlock]:
    """Decompress each file once. On the first error, yield a block with its message and stop."""
    try:
        archive = zipfile.ZipFile(source)
        for file, entry in _find_first_entries(archive, files).items():
            with io.TextIOWrapper(
                archive.open(entry), encoding="utf-8-sig", newline=""
            ) as text:
                try:
                    line_no = HEADER_LINE
                    if file in wanted:
                        for cells in _project_columns(
                            _parse_csv_blocks(text), wanted[file]
                        ):
                            yield resource_id, file, line_no, cells
                            line_no += len(cells)
                    while text.read(_CHUNK_CHARACTERS):
                        pass
                except UnicodeDecodeError as error:
                    raise ValueError(f"{entry.filename} is not UTF-8") from error
    except _ARCHIVE_READ_ERRORS as error:
        yield resource_id, None, HEADER_LINE, pa.array([[str(error)]], _CELLS_TYPE)


def _to_record_batch(pieces: list[_RecordBlock]) -> pa.RecordBatch:
    resource_ids, files, first_lines, cells = zip(*pieces)
    block_ids = np.repeat(np.arange(len(pieces)), list(map(len, cells)))
    file = pa.array(files, pa.string()).take(block_ids)
    line_numbers = (
        np.take(first_lines, block_ids)
        + np.arange(len(block_ids))
        - np.searchsorted(block_ids, block_ids)
    )
    line_no = pa.array(line_numbers, mask=np.asarray(file.is_null()))
    columns = [np.take(resource_ids, block_ids), file, line_no, pa.concat_arrays(cells)]
    return pa.record_batch(columns, schema=_SCHEMA)


def _to_record_batches(pieces: Iterator[_RecordBlock]) -> Batches:
    csv.field_size_limit(sys.maxsize)
    buffer, record_count = [], 0
    for block in pieces:
        buffer.append(block)
        if (record_count := record_count + len(block[-1])) >= _BATCH_RECORDS:
            yield _to_record_batch(buffer)
            buffer, record_count = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def split_archives(
    files: Iterable[str], wanted: Mapping[str, Columns], rows: Batches
) -> Batches:
    """Validate all `files` in each row's archive and stream the records of those in `wanted`."""
    return _to_record_batches(
        block
        for batch in rows
        for resource_id, content in zip(batch["resource_id"], batch["archive"])
        for block in _read_archive_blocks(
            resource_id.as_py(), io.BytesIO(content.as_py()), files, wanted
        )
    )


def list_members(files: Iterable[str], archives: Rows) -> Rows:
    """Yield the `file` and uncompressed `size` of matching members of the archive at each `path`.

    Reads only the central directory. If it is unreadable, yields one row with a null `file`.
    """
    for archive in archives:
        with open_seekable(archive["path"]) as source:
            try:
                entries = _find_first_entries(zipfile.ZipFile(source), files)
                sizes = {
                    file: min(entry.file_size, 1 << 48)
                    for file, entry in entries.items()
                }
            except _ARCHIVE_READ_ERRORS:
                sizes = {None: 0}
        yield from (
            archive | {"file": file, "size": size} for file, size in sizes.items()
        )


def split_members(wanted: Mapping[str, Columns], members: Batches) -> Batches:
    """Stream the records of the listed archive members, reading only their byte ranges."""

    def read_member(
        resource_id: int, path: str, file: str | None
    ) -> Iterator[_RecordBlock]:
        with open_seekable(path) as source:
            yield from _read_archive_blocks(
                resource_id, source, [file] if file else [], wanted
            )

    return _to_record_batches(
        block
        for batch in members
        for member in batch.to_pylist()
        for block in read_member(**member)
    )
