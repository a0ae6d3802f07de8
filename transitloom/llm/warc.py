"""Read and write WARC archives with payload deduplication.

A capture is a record's index entry: `url`, `date`, `record_type`, `filename`, `offset`, `length`.
"""

import gzip
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    least,
    lit,
    md5,
    regexp_replace,
    row_number,
    sequence,
    sha1,
    struct,
    substring_index,
    unhex,
    when,
)

from transitloom.execution import materialize
from transitloom.files import SharedPath
from transitloom.llm.bucketed import get_shuffle_partitions
from transitloom.llm.expressions import null_to_empty
from transitloom.llm.urls import target_uri
from transitloom.llm.warc_records import format_record, gzip_members, parse_record
from transitloom.sources.tables import export_table
from transitloom.sources.task_files import (
    AtomicFileWriter,
    Rows,
    open_for_ranges,
    stream_rows,
)

_LOCATION_SCHEMA = "filename string, offset bigint, length bigint"
CAPTURE_SCHEMA = f"url string, date string, record_type string, {_LOCATION_SCHEMA}"
RECORD_SCHEMA = f"""page_id bigint, url string, date string, record_type string, record_id string,
    refers_to string, refers_to_url string, payload_digest string, payload binary, {_LOCATION_SCHEMA}"""

_PAGE_TYPE = "struct<page_id: bigint, url: string, sha1: binary>"
_SUFFIX = ".warc.gz"
_RECORDS_PER_FILE = 100_000
_SECTION_BYTES = 1 << 18


def _write_files(folder: str, date: str, file_bytes: int, pages: Rows) -> Rows:
    for first_page in pages:
        writer, captures = AtomicFileWriter(folder), []
        for page in chain([first_page], pages):
            record_type = "response" if page["refers_to"] is None else "revisit"
            location = writer.append(format_record(page, date))
            captures.append(
                {"url": page["url"] or None, "date": date, "record_type": record_type}
                | location
            )
            if writer.size >= file_bytes or len(captures) == _RECORDS_PER_FILE:
                break
        filename = writer.publish_by_content(_SUFFIX)
        yield from ({**capture, "filename": filename} for capture in captures)


def _record_id(date: str, page: Column, copy: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    name = concat_ws(
        " ", lit(date), F.hex(page["sha1"]), copy, page["url"], page["page_id"]
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _explode_duplicates(page_counts: DataFrame) -> DataFrame:
    """Emit a row for each `copy` of a page after the first, repartitioned in file-sized batches."""
    copies, start = col("copies"), col("start")
    batch_starts = sequence(lit(2), copies, lit(_RECORDS_PER_FILE))
    batches = page_counts.filter(copies > 1).withColumn("start", explode(batch_starts))
    repartitioned = batches.repartition(
        get_shuffle_partitions(page_counts.sparkSession), "page", "start"
    )
    copy_numbers = sequence(start, least(copies, start + (_RECORDS_PER_FILE - 1)))
    return repartitioned.withColumn("copy", explode(copy_numbers)).drop("start")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row to files of about `file_bytes`, and return the captures.

    The payload is the UTF-8 encoded `html`, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the largest `page_id` becomes the response
    and the rest become revisits. Null IDs sort lowest, and only one of a set of duplicate rows
    becomes the response. Null URLs are stored as empty strings. Each page is a single record
    regardless of size, and a task holds only a few pages in memory at a time.

    The captures are also saved to `<folder>/captures`, which is written last and must not already
    exist. Payloads are shuffled by ID and URL to avoid skew from heavily duplicated pages. Rows
    with the same ID, URL and payload are counted before the shuffle and rebuilt from that count.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    page_key = struct("page_id", target_uri("url"), unhex(sha1(payload))).cast(
        _PAGE_TYPE
    )
    keyed_pages = pages.select(page_key, payload).toDF("page", "payload")
    page = col("page")
    original = col("original")
    copy = col("copy")

    payload_size = F.length("payload")
    small_payload = when(payload_size < min_revisit_bytes, col("payload")).alias(
        "payload"
    )
    grouped = keyed_pages.groupBy(
        page, payload_size.alias("payload_bytes"), small_payload
    )
    page_counts = materialize(grouped.agg(count("*").alias("copies")))
    large_pages = page_counts.filter(col("payload_bytes") >= min_revisit_bytes)
    originals = materialize(
        large_pages.groupBy("page.sha1").agg(F.max(page).alias("original"))
    )
    page_metadata = page_counts.withColumn("sha1", page["sha1"]).join(
        originals, "sha1", "left"
    )

    copy_number = row_number().over(Window.partitionBy(page).orderBy(page))
    distinct_pages = keyed_pages.withColumn("copy", copy_number).filter(copy == 1)
    is_revisit = original.isNotNull() & ((page != original) | (copy > 1))
    records = (
        distinct_pages.join(page_metadata.drop("payload"), "page")
        .unionByName(_explode_duplicates(page_metadata))
        .select(
            "page.*",
            _record_id(date, page, copy).alias("record_id"),
            when(is_revisit, _record_id(date, original, lit(1))).alias("refers_to"),
            when(is_revisit, original["url"]).alias("refers_to_url"),
            "payload_bytes",
            when(~is_revisit, col("payload")).alias("payload"),
        )
    )
    target = SharedPath(pages.sparkSession, folder)
    target.make_folder()
    write_partition = partial(_write_files, target.qualified, date, file_bytes)
    return export_table(
        stream_rows(records, write_partition, CAPTURE_SCHEMA), f"{folder}/captures"
    )


def _read_ranges(folder: str, captures: Rows) -> Rows:
    for filename, file_captures in groupby(captures, itemgetter("filename")):
        with open_for_ranges(f"{folder}/{filename}") as archive:
            for capture in file_captures:
                member = archive.read_at(capture["length"], capture["offset"])
                yield parse_record(gzip.decompress(member)) | capture


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch each capture's record with a range read. Revisit records have a null payload.

    Captures are partitioned by filename and byte range, so large files are read in parallel. A
    corrupt record raises an error.
    """
    spark = captures.sparkSession
    section = floor(col("offset") / _SECTION_BYTES)
    # A capture is far smaller than its record, so Spark must not size these tasks by their input.
    locations = captures.select("filename", "offset", "length")
    sections = locations.repartition(get_shuffle_partitions(spark), "filename", section)
    read_partition = partial(_read_ranges, SharedPath(spark, folder).qualified)
    return stream_rows(
        sections.sortWithinPartitions("filename", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def _read_files(folder: str, files: Rows) -> Rows:
    for file in files:
        with open_for_ranges(f"{folder}/{file['filename']}") as archive:
            for offset, length, record in gzip_members(archive):
                yield parse_record(record) | file | {"offset": offset, "length": length}


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the `.warc.gz` files in a folder, such as an unindexed crawl.

    Files are streamed one record at a time. The result includes the capture columns for indexing.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    files = listing.select(substring_index("path", "/", -1).alias("filename"))
    read_partition = partial(_read_files, SharedPath(spark, folder).qualified)
    return stream_rows(
        files.repartition(get_shuffle_partitions(spark), "filename"),
        read_partition,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for each record, joining revisits to the responses they reference.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the
    response's `page_id`) and `url`. A revisit whose response is missing from `records` has a null
    size; `fetching.fetch_pages` resolves it through the index instead.
    """
    metadata = materialize(
        records.withColumn("payload_bytes", F.length("payload")).drop("payload")
    )
    responses = metadata.filter(col("record_type") != "revisit").select(
        col("record_id").alias("holder"),
        struct("page_id", "payload_bytes").alias("held"),
    )
    response_id = coalesce("refers_to", "record_id")
    return (
        metadata.withColumn("holder", response_id)
        .join(responses, "holder", "left")
        .select(
            "page_id",
            col("held.payload_bytes").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            when(col("record_type") == "revisit", col("held.page_id")).alias(
                "refers_to"
            ),
            "url",
        )
    )
