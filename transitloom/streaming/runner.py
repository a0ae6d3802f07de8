"""Sources and the shared sink for the streaming jobs.

Responses and archives must be processed however late they arrive, so no watermark could safely
evict Spark's built-in streaming state. The jobs keep their state in a partitioned store instead:
each micro-batch appends its rows, which are merged on read, and applying a batch is idempotent.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from transitloom.sources.store import Table, TableStore


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files in a landing directory and its subdirectories as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def replay_as_stream(
    df: DataFrame, id_column: str, landing_dir: str, batches: int = 3
) -> DataFrame:
    """Replay an archived table as a stream of out-of-order micro-batches, as in a rebuild."""
    bucket_id = pmod(xxhash64(id_column), lit(batches))
    df.withColumn("delivery", bucket_id).write.partitionBy("delivery").parquet(
        landing_dir
    )
    spark = df.sparkSession
    num_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    if not num_files:
        df.write.parquet(f"{landing_dir}/empty")
    return read_landing_stream(
        spark, landing_dir, df.schema, max(math.ceil(num_files / batches), 1)
    )


def start_merge_stream(
    stream: DataFrame,
    store: TableStore,
    checkpoint_name: Table,
    merge_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call `merge_batch` on each micro-batch, checkpointing the stream in the store's folder.

    `every` is the trigger interval, such as '1 minute'. If it is omitted, the stream processes all
    available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda batch, _: merge_batch(batch))
        .option("checkpointLocation", f"{store.folder}/_streams/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
