"""Run graph kernels in Spark tasks on size-limited graphs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transitloom.execution import register_pickle_by_value
from transitloom.operators.graph import kernels

register_pickle_by_value(kernels)

TASK_ROWS_SETTING = "spark.transitloom.graph.taskRows"


def rows_per_task(spark: SparkSession, override: int | None = None) -> int:
    """Return the per-task row limit for a single graph, from `override` or the session config.

    The limit protects executor memory and doesn't affect results: larger graphs fall back to joins.
    """
    return (
        int(spark.conf.get(TASK_ROWS_SETTING, "500000"))
        if override is None
        else override
    )


def run_kernel(
    packed_graphs: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., kernels.Chunks],
    output_ddl: str,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition by `keys` and `split_by`, then run the kernel on each row's array columns.

    Uses hash partitioning rather than round-robin, so a retried task receives the same rows.
    """
    schema = StructType(
        [packed_graphs.schema[key] for key in keys]
        + StructType.fromDDL(output_ddl).fields
    )
    num_partitions = packed_graphs.sparkSession.sparkContext.defaultParallelism
    partitioned = packed_graphs.repartition(num_partitions, *keys, *split_by)
    return partitioned.mapInArrow(partial(kernels.run_on_rows, kernel, keys), schema)
