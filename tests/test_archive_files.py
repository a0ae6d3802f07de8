"""Tests for merging archives from disk and writing archives in parallel."""

import io
import zipfile
import zlib
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, lpad, shiftright, spark_partition_id
from tests.support.builders import to_csv_entries, stop, timetable, make_zip
from tests.support.compare import collect_sorted_values
from transitloom.jobs.archive_files import merge_archive_file, merge_archive_folder
from transitloom.operators.timetable.archives import archive_problems
from transitloom.sources import task_files, unzip
from transitloom.sources.archives import unpack_files, drop_corrupt_archive_records
from transitloom.sources.zip_format import deflate, write_zip
from transitloom.sources.zipping import build_deflated_chunks, write_feed_archives


def save(path, content: bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


def test_merge_archive_file_is_idempotent(spark, tmp_path):
    path = save(tmp_path / "latest.zip", make_zip(to_csv_entries(timetable())))
    for _ in range(2):
        report_df = merge_archive_file(
            spark, path, "town", date(2025, 4, 21), f"{tmp_path}/history"
        )
    assert collect_sorted_values(
        report_df, "file_name", "status", "run_no", "new_stops", "days_supplied"
    ) == [("2025-04-21_latest.zip", "merged", 1, 2, 10)]


def test_unpacks_members_in_parallel_and_drops_entire_corrupt_archive(spark, tmp_path):
    entries = to_csv_entries(
        timetable(stops=[stop(str(number)) for number in range(60_000)])
    )
    # Deliberately place an invalid UTF-8 byte beyond the first batch of records.
    corrupt = entries | {"stops.txt": entries["stops.txt"].encode() + b"\xff"}
    paths = [
        (n, save(tmp_path / f"{n}.zip", make_zip(e)))
        for n, e in enumerate([entries, corrupt])
    ]
    unpacked_df = unpack_files(
        spark.createDataFrame(paths, ["resource_id", "path"]).coalesce(1)
    )
    valid_df = unpacked_df.withColumn("task", spark_partition_id()).filter(
        "resource_id = 0"
    )
    assert valid_df.select("task").distinct().count() > 2
    filtered_df = drop_corrupt_archive_records(unpacked_df).filter(
        "file IS NULL OR file = 'stops'"
    )
    counts = collect_sorted_values(
        filtered_df.groupBy("resource_id", "file").count(),
        "resource_id",
        "file",
        "count",
    )
    assert counts == [(0, "stops", 60_001), (1, None, 1)]
    assert collect_sorted_values(archive_problems(unpacked_df), "detail") == [
        ("stops.txt is not UTF-8",)
    ]


def test_storage_error_is_not_treated_as_corrupt_archive(monkeypatch):
    class FailingReader:
        def size(self) -> int:
            return 100

        def read_at(self, length: int, offset: int) -> bytes:
            raise OSError("connection reset")

    monkeypatch.setattr(task_files, "open_for_ranges", lambda location: FailingReader())
    with pytest.raises(task_files.StorageError):
        list(unzip.list_members(["stops"], [{"path": "anywhere"}]))


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.binary(max_size=300), max_size=5), max_size=3))
def test_independently_compressed_chunks_form_valid_zip(members):
    stream = io.BytesIO()
    write_zip(
        stream, [(f"{n}.txt", map(deflate, chunks)) for n, chunks in enumerate(members)]
    )
    with zipfile.ZipFile(stream) as archive:
        actual = [(archive.read(entry), entry.CRC) for entry in archive.infolist()]
    assert actual == [
        (content, zlib.crc32(content)) for content in map(b"".join, members)
    ]


def test_large_dataset_compression_is_distributed_across_tasks(spark, tmp_path):
    agency_ids = [f"{number:06}" for number in range(100_000)]
    agencies_df = spark.range(len(agency_ids)).select(
        lit("city").alias("slug"),
        lpad(col("id").cast("string"), 6, "0").alias("agency_id"),
        lit('"A", b').alias("agency_name"),
    )
    chunks_df = build_deflated_chunks({"agency": agencies_df})
    sizes = collect_sorted_values(
        chunks_df.groupBy(shiftright("chunk_no", 32)).sum("size"), "sum(size)"
    )
    assert len(sizes) == 8 and max(sizes)[0] < 3 * min(sizes)[0]

    write_feed_archives({"agency": agencies_df}, str(tmp_path / "feeds"))
    with zipfile.ZipFile(tmp_path / "feeds/timetable-city.zip") as archive:
        lines = archive.read("agency.txt").decode().splitlines()
    assert lines == [
        "agency_id,agency_name",
        *(f'{id_},"""A"", b"' for id_ in agency_ids),
    ]
