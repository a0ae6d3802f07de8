"""Graph searches implemented as iterative joins, for graphs too large for one task.

Each step checkpoints only its new or improved states to shared storage, so losing an executor
requires recomputing at most that step.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from transitloom.execution import new_scratch_path

# Compact the update log after at most this many steps to keep its file listing short.
_STEPS_PER_LOG = 16


class StepResults(list[DataFrame]):
    """Materialized results of successive steps, readable individually or in a single scan.

    `sizes` holds the row count of each step, observed during the write.
    """

    def __init__(self, first: DataFrame):
        self._reader = first.sparkSession.read.schema(first.schema)
        self._folder = new_scratch_path(first.sparkSession, "steps")
        self._schema = first.schema
        self.sizes: list[int] = []
        self.add(first)

    def add(self, df: DataFrame) -> None:
        path = f"{self._folder}/{len(self)}"
        observation = Observation()
        typed_df = df.select(*(col(f.name).cast(f.dataType) for f in self._schema))
        typed_df.observe(observation, count("*").alias("rows")).write.parquet(path)
        self.append(self._reader.parquet(path))
        self.sizes.append(observation.get["rows"])

    def together(self) -> DataFrame:
        return self._reader.parquet(self._folder, recursiveFileLookup=True)


def minimize(
    initial: DataFrame,
    state_cols: Sequence[str],
    cost_col: str,
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the minimum cost of every reachable state; `expand` generates next-step candidates.

    Candidates are compared against an update log, compacted to one row per state whenever it
    doubles. However often states improve, a step compares against at most twice the state count.
    """

    def get_min_costs(df: DataFrame) -> DataFrame:
        return df.groupBy(*state_cols).agg(F.min(cost_col).alias(cost_col))

    is_dominated = (struct(*state_cols) == col("at")) & (col(cost_col) >= col("by"))
    log = StepResults(initial)
    frontier, frontier_size = log[-1], log.sizes[-1]
    while frontier_size:
        if sum(log.sizes) > 2 * log.sizes[0] or len(log) > _STEPS_PER_LOG:
            log = StepResults(get_min_costs(log.together()))
        known_costs = (
            log.together().select(struct(*state_cols), cost_col).toDF("at", "by")
        )
        log.add(
            get_min_costs(expand(frontier)).join(known_costs, is_dominated, "left_anti")
        )
        frontier, frontier_size = log[-1], log.sizes[-1]
    return get_min_costs(log.together())


def join_outgoing_edges(
    states: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each state to the outgoing edges of its `node`."""
    return states.withColumnRenamed("node", "src").join(edges, [*keys, "src"])
