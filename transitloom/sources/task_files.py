"""Executor-side file I/O for formats that Spark has no writer for.

Locations are URIs that PyArrow can open from every executor, such as `hdfs:`, `s3:` or a shared
`file:` mount.
"""

import hashlib
import io
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transitloom.execution import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

Rows = Iterator[dict]

_ROWS_PER_BATCH = 256


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )


def open_for_ranges(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


class StorageError(Exception):
    """A storage failure that does not imply a corrupt file. The task fails and is retried."""


class _RangeReader(io.RawIOBase):
    def __init__(self, location: str):
        self._location = location
        self._file = open_for_ranges(location)
        self._at = 0
        self.size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._at, self.size)[whence]) < 0:
            raise OSError("The file is too short.")
        self._at = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if (length := min(len(buffer), self.size - self._at)) <= 0:
            return 0
        try:
            data = self._file.read_at(length, self._at)
        except OSError as error:
            raise StorageError(self._location) from error
        buffer[: len(data)], self._at = data, self._at + len(data)
        return len(data)


def open_seekable(location: str) -> io.BufferedReader:
    """Open a seekable reader whose read failures raise `StorageError`, unlike parser errors."""
    reader = _RangeReader(location)
    return io.BufferedReader(reader, min(reader.size + 1, 1 << 20))


def list_file_names(location: str) -> list[str]:
    """List the file names in a folder, or return [''] if the location is itself a file."""
    filesystem, path = _resolve_filesystem(location)
    if filesystem.get_file_info(path).is_file:
        return [""]
    return [
        info.base_name
        for info in filesystem.get_file_info(fs.FileSelector(path))
        if info.is_file
    ]


class AtomicFileWriter:
    """Write to a hidden temporary file and rename it once complete.

    A failed task leaves only a hidden file, and a retry overwrites any files it already published.
    """

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._path = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._digest = hashlib.sha256()
        self.stream = self._system.open_output_stream(
            self._path, None, buffer_size=1 << 20
        )

    @property
    def size(self) -> int:
        return self.stream.tell()

    def append(self, data: bytes) -> dict[str, int]:
        """Append bytes and return their `offset` and `length`."""
        self._digest.update(data)
        return {"offset": self.size, "length": self.stream.write(data)}

    def publish(self, name: str) -> str:
        """Close the file, rename it to `name`, and return that name."""
        self.stream.close()
        self._system.move(self._path, f"{self._folder}/{name}")
        return name

    def publish_by_content(self, suffix: str) -> str:
        """Publish under a hash of the appended bytes, so offsets into the file never go stale."""
        return self.publish(self._digest.hexdigest()[:32] + suffix)


def stream_rows(df: DataFrame, step: Callable[[Rows], Rows], returns: str) -> DataFrame:
    """Stream each partition's rows through a generator, using small batches to limit memory."""
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch[start : start + _ROWS_PER_BATCH].to_pylist()
        )
        for results in batched(step(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return df.mapInArrow(process_partition, returns)


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each batch wherever a key changes, and yield (key values, slice) pairs."""
    for batch in batches:
        ends = {
            end
            for key in keys
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(ends)]):
            yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]
