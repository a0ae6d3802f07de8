"""Run pipeline stages with checkpoints, so a driver failure loses only the stage in progress.

<folder>/<stage>-<id>/   stage output, as Parquet
<folder>/<stage>.done    completion marker containing the output folder's name
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from transitloom.execution import scratch_scope
from transitloom.files import OwnFolder, SharedPath

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    stages: Sequence[Stage], docs: DataFrame, data_dir: str, folder: str
) -> DataFrame:
    """Run the stages, resuming from the last checkpoint in `folder`, and return the final output.

    Use a separate folder for each input. When a stage finishes, its scratch tables are deleted,
    along with the previous stage's output if this run wrote it. At most two copies of the corpus
    therefore exist at a time.
    """
    spark = docs.sparkSession
    root = SharedPath(docs.sparkSession, folder)
    markers = [root / f"{name}.done" for name, _ in stages]
    num_completed = max(
        (i + 1 for i, path in enumerate(markers) if path.exists()), default=0
    )
    if num_completed:
        docs = spark.read.parquet(
            f"{root.location}/{markers[num_completed - 1].read_text()}"
        )

    prev_target = None
    for (name, stage), marker in zip(stages[num_completed:], markers[num_completed:]):
        attempt_id = f"{name}-{uuid.uuid4().hex}"
        with scratch_scope(spark):
            result = stage(spark, docs, data_dir)
            target = OwnFolder(spark, f"{root.location}/{attempt_id}", lasting=True)
            result.write.parquet(target.location, mode="append")
        marker.publish_text(attempt_id)
        if prev_target:
            prev_target.remove()
        docs = spark.read.schema(result.schema).parquet(target.location)
        prev_target = target
    return docs
