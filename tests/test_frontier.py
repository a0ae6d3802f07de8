"""Tests that iterative join-based search finds minimum costs without rescanning superseded states."""

from pyspark.sql.functions import col

from transitloom.operators.graph import frontier


def compute_min_costs(
    spark, edges: list[tuple[int, int, int]], origins: list[int]
) -> dict[int, int]:
    edges_df = spark.createDataFrame(edges, "src int, dst int, length bigint")
    initial_states = spark.createDataFrame(
        [(node, 0) for node in origins], "node int, cost bigint"
    )

    def expand_frontier(improved_states):
        candidates = frontier.join_outgoing_edges(improved_states, edges_df, [])
        return candidates.select("dst", col("cost") + col("length")).toDF(
            "node", "cost"
        )

    return dict(
        frontier.minimize(initial_states, ["node"], "cost", expand_frontier).collect()
    )


def test_rows_read_stay_bounded_when_states_improve_every_step(spark, monkeypatch):
    chain, leaves = range(6), range(100, 130)
    edges = [(node, node + 1, 1) for node in chain[:-1]]
    edges += [(node, leaf, 50 - 2 * node) for node in chain for leaf in leaves]
    rows_read = []
    original_together = frontier.StepResults.together

    def record_row_count(step_results):
        df = original_together(step_results)
        rows_read.append(df.count())
        return df

    monkeypatch.setattr(frontier.StepResults, "together", record_row_count)
    costs = compute_min_costs(spark, edges, [0])

    assert costs == {node: node for node in chain} | dict.fromkeys(leaves, 45)
    # Compaction reads a log of at most twice the state count, plus the rows from one more step.
    assert max(rows_read) <= 3 * len(costs)


def test_terminates_on_zero_cost_cycle_and_omits_unreachable_states(spark):
    assert compute_min_costs(spark, [(0, 1, 0), (1, 0, 0), (2, 0, 1)], [0]) == {
        0: 0,
        1: 0,
    }


def test_empty_origins_return_empty_result(spark):
    assert compute_min_costs(spark, [(0, 1, 1)], []) == {}
