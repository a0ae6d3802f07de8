"""Write GTFS timetable archives as ZIP files.

Records are formatted as CSV, range-partitioned and sorted, and each task compresses its partition.
Datasets of any size are thus compressed in parallel; the final task only concatenates the chunks.
"""

import sys
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from transitloom.execution import materialize, register_pickle_by_value
from transitloom.files import OwnFolder
from transitloom.operators.rows import union_all
from transitloom.sources import zip_format
from transitloom.sources.folders import list_files
from transitloom.sources.gtfs import FILE_FIELDS
from transitloom.sources.task_files import (
    AtomicFileWriter,
    Rows,
    split_batches_by_key,
    stream_rows,
)
from transitloom.sources.zip_format import Chunk, deflate, write_zip

register_pickle_by_value(sys.modules[__name__])
register_pickle_by_value(zip_format)

_ARCHIVE_PREFIX = "timetable-"
_CHUNK_SCHEMA = "slug string, file string, chunk_no bigint, deflated binary, size bigint, crc bigint"


def _format_csv_cell(name: str, kind: str) -> Column:
    text = coalesce(col(name).cast("string"), lit(""))
    if kind != "string":
        return text
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]|^\s|\s$'), quoted).otherwise(text)


def _deflate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_numbers = count(TaskContext.get().partitionId() << 32)
    for (slug, file), batch in split_batches_by_key(batches, "slug", "file"):
        lines = pa.ListArray.from_arrays(
            [0, len(batch)], batch["line"].cast(pa.binary())
        )
        chunk = deflate(pc.binary_join(lines, b"")[0].as_py())
        chunk_key = {"slug": slug, "file": file, "chunk_no": next(chunk_numbers)}
        yield pa.RecordBatch.from_pylist([chunk_key | chunk._asdict()])


def _iter_zip_members(
    headers: dict[str, bytes], chunks: Rows
) -> Iterator[tuple[str, Iterator[Chunk]]]:
    pending_headers = dict(headers)
    for file, file_rows in groupby(chunks, itemgetter("file")):
        data_chunks = (
            Chunk(row["deflated"], row["size"], row["crc"]) for row in file_rows
        )
        yield f"{file}.txt", chain([deflate(pending_headers.pop(file))], data_chunks)
    yield from (
        (f"{file}.txt", [deflate(header)]) for file, header in pending_headers.items()
    )


def _assemble_archives(folder: str, headers: dict[str, bytes], chunks: Rows) -> Rows:
    for slug, archive_chunks in groupby(chunks, itemgetter("slug")):
        writer = AtomicFileWriter(folder)
        write_zip(writer.stream, _iter_zip_members(headers, archive_chunks))
        yield {"file": writer.publish(f"{_ARCHIVE_PREFIX}{quote(slug, safe='')}.zip")}


def _get_column_names(file: str) -> list[str]:
    return [field.name for field in FILE_FIELDS[file]]


def build_deflated_chunks(files: Mapping[str, DataFrame]) -> DataFrame:
    """Compress the records into chunks of CSV lines, with `chunk_no` as their sort key.

    The upper 32 bits of `chunk_no` hold the partition ID. Range partition boundaries are sampled,
    so the result is materialized before anything downstream depends on them.
    """

    def to_csv_lines(file: str, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        cells = [
            _format_csv_cell(name, dtypes[name]) for name in _get_column_names(file)
        ]
        line = concat(concat_ws(",", *cells), lit("\r\n"))
        call_no = col("stop_sequence") if file == "stop_times" else lit(0)
        projected = df.select(
            "slug", lit(file), _get_column_names(file)[0], call_no, line
        )
        return projected.toDF("slug", "file", "id", "call_no", "line")

    lines = union_all([to_csv_lines(file, df) for file, df in files.items()])
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_lines = lines.repartitionByRange(
        num_partitions, *lines.columns
    ).sortWithinPartitions(lines.columns)
    return materialize(
        sorted_lines.drop("id", "call_no").mapInArrow(_deflate_lines, _CHUNK_SCHEMA)
    )


def write_feed_archives(files: Mapping[str, DataFrame], folder: str) -> None:
    """Write the records of each `slug` to `timetable-<slug>.zip` in a new folder.

    Every archive contains all the given files, with the columns declared in `FILE_FIELDS` and
    nulls as empty cells. The `_SUCCESS` marker is written last.
    """
    chunks = (
        build_deflated_chunks(files)
        .repartition("slug")
        .sortWithinPartitions("slug", "chunk_no")
    )
    output_folder = OwnFolder(chunks.sparkSession, folder, lasting=True)
    headers = {
        file: (",".join(_get_column_names(file)) + "\r\n").encode() for file in files
    }
    written_files = stream_rows(
        chunks,
        partial(_assemble_archives, output_folder.qualified, headers),
        "file string",
    )
    written_files.write.format("noop").mode("append").save()
    (output_folder / "_SUCCESS").write_text("")


def list_feed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `slug` and `path` of each archive that `write_feed_archives` wrote to a folder."""
    pattern = rf"\A{_ARCHIVE_PREFIX}(.*)\.zip\z"
    slug = url_decode(regexp_extract("file_name", pattern, 1))
    files = list_files(spark, folder).filter(isnull("subfolder"))
    return files.filter(col("file_name").rlike(pattern)).select(
        slug.alias("slug"), "path"
    )
