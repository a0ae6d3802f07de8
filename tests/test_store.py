"""Tests for the table store and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support.compare import collect_sorted_values
from tests.support.odd_data import SLUGS
from transitloom.execution import materialize, scratch_scope, get_shared_folder
from transitloom.files import OwnFolder, SharedPath
from transitloom.sources.manifests import ManifestLog
from transitloom.sources.store import FOLDERS_PER_COMPACTION, TableStore


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path), "key", unpartitioned=["whole"])


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


def content(
    store: TableStore, name: str, partitions: set[str] | None = None
) -> list[tuple]:
    return collect_sorted_values(store.read(name, partitions), "key", "value")


def test_replace_append_and_unpartitioned_tables(reopen, table):
    first = table(("a", 1), ("b", 1), ("c", 1))
    second = table(("a", 2))
    reopen().commit({"replaced": first, "whole": first}, {"appended": first})
    reopen().commit(
        {"replaced": second, "whole": second}, {"appended": second}, emptied=["c"]
    )
    assert content(reopen(), "replaced") == [("a", 2), ("b", 1)]
    assert content(reopen(), "whole") == [("a", 2)]
    assert content(reopen(), "appended", {"a", "c"}) == [("a", 1), ("a", 2), ("c", 1)]


def test_sections_split_large_partition_and_spread_small_ones_across_tasks(
    spark, tmp_path, table
):
    rows = [("large", value) for value in range(40)] + [
        (f"small {n}", 0) for n in range(8)
    ]
    store = TableStore(spark, str(tmp_path), "key", sections={"rows": "value DIV 10"})
    store.commit({"rows": table(*rows)})
    files = list(tmp_path.glob("rows/*/*/*.parquet"))
    assert content(store, "rows") == rows
    small_partition_files = [file for file in files if file.parent.name != "key=large"]
    assert (
        len(small_partition_files) == 8
        and 1 < len(files) - len(small_partition_files) <= 4
    )
    assert len({file.name.split("-")[1] for file in small_partition_files}) > 2


def test_partition_values_can_be_arbitrary_strings(reopen, table):
    reopen().commit({"rows": table(*((slug, 1) for slug in SLUGS))})
    for slug in SLUGS:
        assert content(reopen(), "rows", {slug}) == [(slug, 1)]


def test_failed_commit_leaves_all_tables_unchanged(reopen, table, tmp_path):
    reopen().commit({"left": table(("a", 1)), "right": table(("a", 1))})
    failing = table(("a", 2)).withColumn("value", raise_error("lost").cast("int"))
    with pytest.raises(PySparkException):
        reopen().commit({"left": table(("a", 2)), "right": failing})
    assert content(reopen(), "left") == content(reopen(), "right") == [("a", 1)]
    [unused_folder] = reopen().unused_folders()
    assert Path(unused_folder).is_relative_to(tmp_path / "left")


def test_stale_writer_cannot_overwrite_commit(reopen, table):
    first_writer, stale_writer = reopen(), reopen()
    first_writer.commit({"rows": table(("a", 1))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"rows": table(("b", 1))})
    assert content(reopen(), "rows") == [("a", 1)]


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path):
    writers = range(6)
    manifests = ManifestLog(SharedPath(spark, str(tmp_path)))
    barrier = Barrier(len(writers))

    def publish(commit_no: int, writer: int) -> None:
        barrier.wait()
        manifests.publish(commit_no, {"writer": writer})

    # An existence check cannot prevent the race, so make every writer see the path as available.
    for commit_no in range(1, 6):
        with mock.patch.object(SharedPath, "exists", return_value=False):
            with ThreadPoolExecutor(len(writers)) as pool:
                futures = [
                    pool.submit(publish, commit_no, writer) for writer in writers
                ]
        error_types = [type(future.exception()) for future in futures]
        assert error_types.count(FileExistsError) == len(writers) - 1
        assert manifests.newest() == {"writer": error_types.index(type(None))}
    assert not list(tmp_path.glob("*.draft"))


@pytest.mark.parametrize(
    ("hint", "listings"), [(None, 0), ("18", 0), ("", 1), ("99", 1)]
)
def test_manifests_are_listed_only_when_hint_is_invalid(
    spark, tmp_path, hint, listings
):
    folder = SharedPath(spark, str(tmp_path))
    for commit_no in range(1, 21):
        ManifestLog(folder).publish(commit_no, {"commits": commit_no})
    if hint is not None:
        (folder / "newest").write_text(hint, overwrite=True)
    with mock.patch.object(folder, "names", wraps=folder.names) as listing_spy:
        assert ManifestLog(folder).newest() == {"commits": 20}
    assert listing_spy.call_count == listings


def test_appends_are_compacted_without_losing_or_duplicating_rows(reopen, table):
    for batch_no in range(FOLDERS_PER_COMPACTION + 1):
        df = table(("a", batch_no), *[("b", 0)] * (batch_no < FOLDERS_PER_COMPACTION))
        reopen().commit(append={"parted": df, "whole": df})
    expected = [("a", n) for n in range(FOLDERS_PER_COMPACTION + 1)] + [
        ("b", 0)
    ] * FOLDERS_PER_COMPACTION
    assert content(reopen(), "parted") == content(reopen(), "whole") == expected
    assert [len(reopen().read(name).inputFiles()) for name in ("parted", "whole")] == [
        2,
        1,
    ]


def test_store_instance_cleans_up_only_its_own_commits(spark, reopen, table, tmp_path):
    reopen().commit({"rows": table(("a", 0))})
    store = TableStore(spark, str(tmp_path), "key", keep_commits=1)
    for value in range(1, 5):
        store.commit({"rows": table(("a", value))})
    remaining = sorted(
        path.name.partition("-")[0] for path in (tmp_path / "rows").iterdir()
    )
    assert remaining == ["commit=1", "commit=4", "commit=5"]


def test_reading_missing_table_requires_fallback_schema(reopen):
    assert reopen().read("rows", if_missing="key string").isEmpty()
    with pytest.raises(FileNotFoundError):
        reopen().read("rows")


def test_scratch_scope_cleans_up_only_its_own_tables(spark, table):
    outer_df = materialize(table(("a", 1)))
    with scratch_scope(spark):
        inner_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert inner_file.exists()
        assert inner_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not inner_file.exists()
    assert outer_df.count() == 1


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(spark, str(tmp_path))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
