"""A Parquet table store with atomic multi-table commits.

    <folder>/<table>/commit=<id>/<column>=<value>/[part=<name>/]*.parquet
    <folder>/<table>/commit=<id>/shared=<column>/[part=<name>/]*.parquet
    <folder>/_manifests/<number>.json

A commit writes new folders, then publishes a manifest listing the folders that make up each table.
Readers use the latest manifest, so partial writes are never visible. No data is overwritten.
If concurrent writers start from the same manifest, exactly one commits and the others fail.

The cost of an append is proportional to the new data. Compaction is tiered: once a partition has
eight folders with similar batch counts, the next append compacts them into one. After n batches a
partition has at most about 8 * log n folders, and each row has been written about log n times.

To avoid small-file overhead, thousands of small partitions may share a folder whose files are
sorted by partition. The manifest lists the folder's live partitions. Each can still be read and
replaced independently, without rewriting the other partitions in that folder.
"""

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from transitloom.execution import (
    run_concurrently,
    materialize,
    limit_broadcast_size,
    scratch_scope,
)
from transitloom.files import OwnFolder, SharedPath
from transitloom.operators.rows import union_all
from transitloom.sources.manifests import ManifestLog
from transitloom.sources.tables import (
    EMPTY_PARTITION,
    create_empty_table,
    restore_partition_column,
)

FOLDERS_PER_COMPACTION = 8
FEW_PARTITIONS_THRESHOLD = 32
SMALL_PARTITION_ROWS = 100_000

_PART_COLUMN = "part"
_SHARED = "shared"

# A (folder, partition) pair identifying the rows of one partition in one folder.
Piece = tuple[str, str]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, where upserts are written as appends.

    `resolve` deduplicates rows within each partition. It must return the same result when some
    input rows are already resolved or appear twice. The store applies it to appended rows, and at
    read time to partitions that span multiple folders.
    """

    name: str
    resolve: Callable[[DataFrame], DataFrame]

    def __str__(self) -> str:
        return self.name


@dataclass(frozen=True)
class Patch:
    """Rows that replace only the given `pieces` and are subpartitioned by `part`."""

    rows: DataFrame
    part: Column
    pieces: Sequence[Piece] = ()


class _Folder(NamedTuple):
    """Folder metadata: its live `partitions`, and whether they cover everything written to it."""

    partitions: Sequence[str]
    batches: int = 1
    is_whole: bool = True

    def only(self, wanted: Container[str]) -> "_Folder":
        selected = [value for value in self.partitions if value in wanted]
        return (
            self
            if len(selected) == len(self.partitions)
            else _Folder(selected, self.batches, False)
        )


Table = str | KeyedTable
# Data to write, or a callable that builds it. Callables run concurrently, and each table is
# written as soon as its data is ready.
Content = DataFrame | Patch | Callable[[], DataFrame | Patch]


class TableStore:
    """A snapshot of the tables under `folder`, taken on open and updated by its own commits.

    Tables are partitioned by the non-null column `partition_by`, unless listed in `unpartitioned`.
    With `keep_commits`, folders written by this instance are deleted after being unreferenced for
    that many commits; readers must finish within that window. Nothing else is ever deleted.

    Spark sizes write tasks by bytes, so a single task can end up writing hundreds of small folders.
    For tables in `sections`, a SQL expression instead splits each partition into sections that are
    distributed across all tasks. Tables in `keyed` are resolved even when referenced only by name.

    With `share_below`, partitions that receive fewer than that many rows in a write share a folder,
    provided there are more than `FEW_PARTITIONS_THRESHOLD` of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str,
        unpartitioned: Iterable[str] = (),
        keep_commits: int | None = None,
        sections: Mapping[str, str] | None = None,
        keyed: Iterable[KeyedTable] = (),
        share_below: int | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.partition_by = partition_by
        self._unpartitioned = set(unpartitioned)
        self._keep_commits = keep_commits
        self._sections = sections or {}
        self._keyed = {table.name: table for table in keyed}
        self._share_below = share_below
        self._last_used: dict[OwnFolder, int] = {}
        self._root = SharedPath(spark, folder)
        self._manifests = ManifestLog(self._root / "_manifests")
        manifest = self._manifests.newest()
        self.commits: int = manifest.get("commits", 0)
        self._tables: dict[str, dict] = _rename_shared_partitions(
            manifest.get("tables", {}), manifest.get("names", [])
        )

    def __contains__(self, table: Table) -> bool:
        return str(table) in self._tables

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df` as short strings, as in the manifest."""
        values_df = df.select(col(self.partition_by).cast("string")).distinct()
        return {value for (value,) in values_df.collect()}

    def read(
        self,
        table: Table,
        partitions: set[str] | None = None,
        if_missing: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table or some partitions. A missing table is empty, given schema `if_missing`."""
        if table not in self:
            if if_missing is None:
                raise FileNotFoundError(f"{self.folder} holds no table '{table}'")
            return create_empty_table(self.spark, if_missing)
        table, folders = self._keyed.get(table, table), self._live(table, partitions)
        if not isinstance(table, KeyedTable):
            return self._scan(table, folders)
        folder_counts = Counter(
            value for meta in folders.values() for value in meta.partitions
        )
        resolved, unresolved = {}, {}
        for folder, meta in folders.items():
            needs_resolving = any(folder_counts[value] > 1 for value in meta.partitions)
            (unresolved if needs_resolving else resolved)[folder] = meta
        df = self._scan(table, resolved)
        return (
            df.unionByName(table.resolve(self._scan(table, unresolved)))
            if unresolved
            else df
        )

    def parts(
        self, table: Table, partitions: set[str] | None = None
    ) -> Iterator[tuple[str, str, str]]:
        """Yield (folder, partition, part) for each `Piece`; part is '' if not subpartitioned."""
        for folder, meta in self._live(table, partitions).items():
            part = folder.partition(f"/{_PART_COLUMN}=")[2]
            yield from ((folder, value, part) for value in meta.partitions)

    def scan(self, table: Table, pieces: Iterable[Piece]) -> DataFrame:
        """Read the given (folder, partition) pairs as stored, without deduplicating."""
        live = self._live(table)
        requested = _group_partitions_by_folder(pieces)
        return self._scan(
            table,
            {folder: live[folder].only(requested[folder]) for folder in requested},
        )

    def commit(
        self,
        replace: Mapping[Table, Content] | None = None,
        append: Mapping[Table, Content] | None = None,
        emptied: Iterable[str] = (),
    ) -> None:
        """Write to multiple tables and publish the changes atomically.

        Rows in `append` are added. Rows in `replace` replace an unpartitioned table entirely; in a
        partitioned table they replace their own partitions and those listed in `emptied`. A `Patch`
        in `replace` replaces its `pieces` instead of the partitions its rows belong to.
        """
        emptied = set(emptied)
        writes = {
            t: partial(self._replace, t, data, emptied)
            for t, data in (replace or {}).items()
        }
        writes |= {
            t: partial(self._append, t, data) for t, data in (append or {}).items()
        }
        with limit_broadcast_size(self.spark):
            entries = run_concurrently(self.spark, *writes.values())
        self._publish(self._tables | dict(zip(map(str, writes), entries)))
        if self._keep_commits is not None:
            self._free_own_folders()

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders for a retention job to delete.

        The result includes in-progress commits, so only call this while no job is writing.
        """
        unused = []
        for table in self._tables:
            live = self._live(table)
            live_commits = {folder.partition("/")[0] for folder in live}
            for commit in (self._root / table).names():
                if commit in live_commits:
                    written = self._subfolders(table, commit, "*=*/*=*")
                    written = written or self._subfolders(table, commit, "*=*")
                else:
                    written = (
                        [commit] if (self._root / f"{table}/{commit}").names() else []
                    )
                unused += [
                    f"{self.folder}/{table}/{name}"
                    for name in written
                    if name not in live
                ]
        return sorted(unused)

    def _live(
        self, table: Table, partitions: set[str] | None = None
    ) -> dict[str, _Folder]:
        """Return metadata for the table's live folders, optionally pruned to `partitions`."""
        entry, live = self._tables.get(str(table), {}), {}
        for folder in entry.get("folders", []):
            meta = entry.get(_SHARED, {}).get(folder) or {
                "partitions": [_get_folder_partition(folder)]
            }
            meta = _Folder(**meta, batches=entry.get("batches", {}).get(folder, 1))
            live[folder] = meta if partitions is None else meta.only(partitions)
        return {folder: meta for folder, meta in live.items() if meta.partitions}

    def _scan(self, table: Table, folders: Mapping[str, _Folder]) -> DataFrame:
        schema = StructType.fromJson(self._tables[str(table)]["schema"])
        # Folders with different layouts need separate scans.
        layouts = defaultdict(dict)
        for folder, meta in folders.items():
            layouts[
                folder.count("/"), _get_folder_partition(folder) is None, meta.is_whole
            ][folder] = meta
        base_path, scans = f"{self.folder}/{table}", []
        for (depth, is_shared, is_whole), layout_folders in layouts.items():
            read_schema = StructType(list(schema))
            if not is_whole:
                read_schema = read_schema.add("commit", "string").add(
                    _PART_COLUMN, "string"
                )
            reader = self.spark.read.schema(read_schema).option("basePath", base_path)
            df = reader.parquet(*(f"{base_path}/{folder}" for folder in layout_folders))
            if not is_whole:
                df = self._counting_rows(df, layout_folders)
            if depth and not is_shared:
                df = restore_partition_column(df, schema, self.partition_by)
            scans.append(df.select(*schema.names))
        return union_all(scans) if scans else create_empty_table(self.spark, schema)

    def _counting_rows(
        self, df: DataFrame, folders: Mapping[str, _Folder]
    ) -> DataFrame:
        """Filter rows read from shared folders to the partitions listed for each folder."""
        key = col(self.partition_by).cast("string")
        folder_keys = []
        folder_ids = []
        values = []
        for folder, meta in folders.items():
            commit, _, *part = (
                unquote(name.partition("=")[2]) for name in folder.split("/")
            )
            folder_keys.append("/".join([commit, *part]))
            folder_ids += [len(folder_keys)] * len(meta.partitions)
            values += meta.partitions
        if len(distinct_values := set(values)) <= FEW_PARTITIONS_THRESHOLD:
            df = df.filter(key.isin(distinct_values))
        lookup_df = self.spark.createDataFrame(
            pa.table({"_folder": folder_ids, "_value": values})
        )
        folder_id = array_position(
            lit(folder_keys), concat_ws("/", "commit", _PART_COLUMN)
        )
        join_condition = (folder_id == col("_folder")) & (key == col("_value"))
        return df.join(broadcast(lookup_df), join_condition, "left_semi")

    def _replace(self, table: Table, content: Content, emptied: set[str]) -> dict:
        data = content() if callable(content) else content
        if isinstance(data, Patch):
            superseded = _group_partitions_by_folder(data.pieces)
            data, written = data.rows, self._write(table, data.rows, data.part)
        else:
            superseded, written = {}, self._write(table, data)
            emptied = emptied.union(*(meta.partitions for meta in written.values()))
        retained = {
            folder: meta.only(
                {*meta.partitions}.difference(emptied, superseded.get(folder, ()))
            )
            for folder, meta in self._live(table).items()
        }
        return _build_manifest_entry(
            data, {f: meta for f, meta in retained.items() if meta.partitions} | written
        )

    def _append(self, table: Table, content: Content) -> dict:
        table = self._keyed.get(table, table)
        df = content() if callable(content) else content
        live, tiers = self._live(table), defaultdict(list)
        for folder, meta in live.items():
            tiers[
                _get_folder_partition(folder),
                int(math.log(meta.batches, FOLDERS_PER_COMPACTION)),
            ].append(folder)
        full_tiers = [
            tier for tier in tiers.values() if len(tier) >= FOLDERS_PER_COMPACTION
        ]
        to_compact = {
            folder: live.pop(folder) for tier in full_tiers for folder in tier
        }
        if to_compact:
            df = df.unionByName(self._scan(table, to_compact), allowMissingColumns=True)
        if isinstance(table, KeyedTable):
            df = table.resolve(df)
        batch_counts = defaultdict(lambda: 1)
        for folder, meta in to_compact.items():
            batch_counts[_get_folder_partition(folder)] += meta.batches
        for folder, meta in self._write(table, df).items():
            live[folder] = meta._replace(
                batches=batch_counts[_get_folder_partition(folder)]
            )
        return _build_manifest_entry(df, live)

    def _subfolders(self, table: Table, commit: str, pattern: str) -> list[str]:
        return [
            f"{commit}/{name}"
            for name in (self._root / f"{table}/{commit}").matches(pattern)
        ]

    def _write(
        self, table: Table, df: DataFrame, part: Column | None = None
    ) -> dict[str, _Folder]:
        commit = f"commit={self.commits + 1}-{uuid.uuid4().hex}"
        target = OwnFolder(self.spark, f"{self.folder}/{table}/{commit}", lasting=True)
        if self._keep_commits is not None:
            self._last_used[target] = self.commits + 1
        if str(table) in self._unpartitioned:
            return self._write_apart(table, commit, df, [])
        partition_cols = [self.partition_by]
        if part is not None:
            df = df.withColumn(_PART_COLUMN, part)
            partition_cols = [*partition_cols, _PART_COLUMN]
        if self._share_below is None:
            return self._write_apart(table, commit, df, partition_cols)
        with scratch_scope(self.spark):
            df, key = materialize(df), col(self.partition_by).cast("string")
            is_large = col("count") >= self._share_below
            sizes_df = df.groupBy(self.partition_by).count()
            num_partitions, large_keys = sizes_df.agg(
                count("*"), collect_list(when(is_large, key))
            ).first()
            if num_partitions - len(large_keys) <= FEW_PARTITIONS_THRESHOLD:
                return self._write_apart(table, commit, df, partition_cols)
            written = {}
            if large_keys:
                written = self._write_apart(
                    table, commit, df.filter(key.isin(large_keys)), partition_cols
                )
            return written | self._write_shared(
                table, commit, df.filter(~key.isin(large_keys)), partition_cols
            )

    def _write_apart(
        self, table: Table, commit: str, df: DataFrame, partition_cols: list[str]
    ) -> dict[str, _Folder]:
        if section_expr := self._sections.get(str(table)):
            num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            output_df = df.repartition(num_tasks, *partition_cols, expr(section_expr))
        else:
            output_df = df.hint("rebalance", *partition_cols)
        output_df.write.partitionBy(partition_cols).parquet(
            f"{self.folder}/{table}/{commit}", mode="append"
        )
        folders = (
            self._subfolders(table, commit, "/".join(["*=*"] * len(partition_cols)))
            if partition_cols
            else [commit]
        )
        return {folder: _Folder([_get_folder_partition(folder)]) for folder in folders}

    def _write_shared(
        self, table: Table, commit: str, df: DataFrame, partition_cols: list[str]
    ) -> dict[str, _Folder]:
        (key, *subpartition_cols), shared_folder = (
            partition_cols,
            f"{commit}/{_SHARED}={self.partition_by}",
        )
        output_df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *subpartition_cols, key
        )
        output_df.write.partitionBy(subpartition_cols).parquet(
            f"{self.folder}/{table}/{shared_folder}"
        )
        partitions_df = df.groupBy(*subpartition_cols).agg(
            collect_set(col(key).cast("string"))
        )
        values_by_part = {
            tuple(map(str, names)): values for *names, values in partitions_df.collect()
        }
        if not subpartition_cols:
            return {shared_folder: _Folder(values_by_part[()])}
        folders = self._subfolders(table, shared_folder, "*=*")
        return {
            folder: _Folder(values_by_part[(unquote(folder.rpartition("=")[2]),)])
            for folder in folders
        }

    def _publish(self, tables: dict[str, dict]) -> None:
        # Dictionary-encode partition values: store each once, and have shared folders use its index.
        version = self.commits + 1
        indices = defaultdict(lambda: len(indices))
        encoded = _rename_shared_partitions(tables, indices)
        self._manifests.publish(
            version, {"commits": version, "tables": encoded, "names": [*indices]}
        )
        self.commits, self._tables = version, tables

    def _free_own_folders(self) -> None:
        live_paths = {
            f"{self.folder}/{table}/{folder.partition('/')[0]}"
            for table in self._tables
            for folder in self._live(table)
        }
        for managed_folder, last_used in list(self._last_used.items()):
            if managed_folder.location in live_paths:
                self._last_used[managed_folder] = self.commits
            elif self.commits - last_used > self._keep_commits:
                managed_folder.remove()
                del self._last_used[managed_folder]


def _get_folder_partition(folder: str) -> str | None:
    """Return the partition value in a folder's path: '' if unpartitioned, None if shared."""
    column, _, value = f"{folder}/".split("/")[1].partition("=")
    if column == _SHARED:
        return None
    return "" if value == EMPTY_PARTITION else unquote(value)


def _group_partitions_by_folder(pieces: Iterable[Piece]) -> dict[str, set[str]]:
    partitions = defaultdict(set)
    for folder, value in pieces:
        partitions[folder].add(value)
    return partitions


def _build_manifest_entry(df: DataFrame, folders: dict[str, _Folder]) -> dict:
    """Build a table's manifest entry from its schema and folder metadata."""
    return {
        "schema": df.schema.jsonValue(),
        "folders": list(folders),
        "batches": {
            folder: meta.batches for folder, meta in folders.items() if meta.batches > 1
        },
        _SHARED: {
            folder: {"partitions": meta.partitions, "is_whole": meta.is_whole}
            for folder, meta in folders.items()
            if _get_folder_partition(folder) is None
        },
    }


def _rename_shared_partitions(
    tables: dict[str, dict], lookup: Mapping | Sequence
) -> dict[str, dict]:
    """Return the manifest entries with each shared folder's partitions mapped through `lookup`."""

    def remap(meta: dict) -> dict:
        return meta | {"partitions": [lookup[value] for value in meta["partitions"]]}

    return {
        table: entry
        | {_SHARED: {f: remap(meta) for f, meta in entry.get(_SHARED, {}).items()}}
        for table, entry in tables.items()
    }
