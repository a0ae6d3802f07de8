"""Count the Spark tasks launched by an action."""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action that triggers a single Spark job and return the job's task count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # The status tracker is updated asynchronously, so poll until it reports success.
    tracker = sc.statusTracker()
    deadline = time.monotonic() + 60
    while time.monotonic() < deadline:
        for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
            if job.status == "SUCCEEDED":
                return sum(
                    tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds
                )
        time.sleep(0.1)
    raise TimeoutError("The action ran no job.")
