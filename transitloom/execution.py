"""How jobs run: shared scratch space, written intermediate tables and side-by-side actions."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from threading import Lock
from types import ModuleType
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct

from transitloom.files import OwnFolder
from transitloom.session import (
    SMALL_TASK_SETTINGS,
    COMPRESSION_FACTOR_KEY,
    LISTING_PARALLELISM_KEY,
    SETTINGS,
    get_listing_parallelism,
)

_application_scratch: dict[tuple[str, str], OwnFolder] = {}
_scoped_scratch: ContextVar[OwnFolder | None] = ContextVar(
    "scoped_scratch", default=None
)
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder all executors can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a session whose executors are all on this machine may leave it unset.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def _create_scratch_folder(spark: SparkSession) -> OwnFolder:
    return OwnFolder(
        spark, f"{get_shared_folder(spark)}/transitloom-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused shared path that lasts until the application, or the open `scratch_scope`, ends."""
    root = _scoped_scratch.get()
    if root is None:
        key = (spark.sparkContext.applicationId, get_shared_folder(spark))
        if key not in _application_scratch:
            _application_scratch[key] = _create_scratch_folder(spark)
        root = _application_scratch[key]
    return f"{root.location}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free the scratch tables written inside the block when it ends, as long-lived jobs must."""
    root = _create_scratch_folder(spark)
    token = _scoped_scratch.set(root)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        root.remove()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting that the session leaves open a value, until the last such block has ended."""
    with _settings_lock:
        if (
            is_ours := _setting_ref_counts[spark, name] > 0
            or spark.conf.get(name, None) is None
        ):
            _setting_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if is_ours:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Have joins allow for how much larger a table is in the driver's memory than in its files."""
    return default_setting(
        spark, COMPRESSION_FACTOR_KEY, SETTINGS[COMPRESSION_FACTOR_KEY]
    )


@contextmanager
def compact_tasks(spark: SparkSession) -> Iterator[None]:
    """Size tasks for rows that are many times larger in memory than on disk, so that sorts fit.

    Such rows are also worth a stronger codec when they are written.
    """
    with ExitStack() as settings:
        for name, value in SMALL_TASK_SETTINGS.items():
            settings.enter_context(default_setting(spark, name, value))
        yield


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Have the scans that are opened in the block list their folders by about a task per core."""
    return default_setting(
        spark, LISTING_PARALLELISM_KEY, get_listing_parallelism(spark)
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute `df` once, as a Parquet table in shared scratch space, and read it back.

    The result survives the loss of any executor and has no lineage. Its readers scan only the
    columns they use, and Spark knows its real size when it chooses between broadcast and shuffle.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "table")
    df.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_if_small(keys: DataFrame, limit: int = 500_000) -> DataFrame:
    """Have joins broadcast a narrow table of at most `limit` rows. It is scanned to count them."""
    return broadcast(keys) if keys.count() <= limit else keys


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add costly columns so that later filters use their values instead of computing them again.

    The optimizer copies a column's expression into every filter on it, but not past a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    kept = [name for name in df.columns if name not in columns]
    return df.select(*kept, inline(array(values)))


def repartition_if_underparallelized(scan: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over all cores before costly per-row work, if most of them would stay idle."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() > cores // 2:
        return scan
    return scan.repartition(cores, *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps side by side, so that one's last tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [step.result() for step in running]


def locked_cached_property(method: Callable[[Any], Any]) -> property:
    """A property that is computed on first use, and only once even if several threads ask."""

    @wraps(method)
    def get(self: Any) -> Any:
        state = vars(self).setdefault(method.__name__, {"lock": Lock()})
        with state["lock"]:
            if "value" not in state:
                state["value"] = method(self)
        return state["value"]

    return property(get)


def register_pickle_by_value(module: ModuleType) -> None:
    """Send a module's code along with the tasks that use it, so executors needn't install it."""
    cloudpickle.register_pickle_by_value(module)
