"""Connected components for any number of graphs of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from transitloom.execution import materialize
from transitloom.operators.graph import kernels
from transitloom.operators.graph.tasks import rows_per_task, run_kernel
from transitloom.operators.rows import split_by_group_size, with_group_totals


def to_undirected(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Normalize links so that `src` <= `dst` and deduplicate them."""
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return links.select(*keys, *endpoints).distinct()


def _contract_once(
    links: DataFrame, keys: Sequence[str], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Merge each node into a leader: whichever of itself and its neighbours has the lowest hash.

    On average this removes a constant fraction of the nodes, regardless of path length (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    min_endpoint = least(
        *(
            struct(
                xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("node")
            )
            for endpoint in ("src", "dst")
        )
    )
    leaders = materialize(
        links.select(
            *keys, explode(array("src", "dst")).alias("node"), min_endpoint.alias("end")
        )
        .groupBy(*keys, "node")
        .agg(F.min("end")["node"].alias("leader"))
    )
    for endpoint in ("src", "dst"):
        links = links.join(
            leaders.withColumnRenamed("node", endpoint), [*keys, endpoint]
        )
        links = links.drop(endpoint).withColumnRenamed("leader", endpoint)
    return leaders, to_undirected(links.filter(col("src") != col("dst")), keys)


def _in_tasks(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    packed_df = links.groupBy(*keys).agg(
        collect_list(struct("src", "dst")).alias("links")
    )
    output_schema = "node string, component string, component_size bigint"
    return run_kernel(packed_df, keys, kernels.components, output_schema)


def component_labels(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Assign each `node` a `label` that two nodes share if and only if they are connected.

    The graph is contracted with joins until no links remain. The number of iterations is
    logarithmic in the size of the largest component, and no task ever holds a whole component.
    `links` is scanned twice, so it should be materialized.
    """
    contractions = []
    while not (contractions and links.isEmpty()):
        leaders, contracted = _contract_once(links, keys, seed=len(contractions))
        contractions.append(leaders)
        links = materialize(contracted)

    labels = contractions.pop().withColumnRenamed("leader", "label")
    for leaders in reversed(contractions):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), [*keys, "leader"], "left"
        )
        labels = joined.select(
            *keys, "node", coalesce("label", "leader").alias("label")
        )
    return materialize(labels)


def _components_by_contraction(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    components = with_group_totals(
        component_labels(links, keys),
        [*keys, "label"],
        F.min("node").alias("component"),
        count("*").alias("component_size"),
    )
    return components.select(*keys, "node", "component", "component_size")


def connected_components(
    links: DataFrame, keys: Sequence[str] = (), task_rows: int | None = None
) -> DataFrame:
    """Return each `node` with its `component` (named after its smallest node) and `component_size`.

    Links are undirected, with string `src` and `dst`; include an isolated node as a self-loop.
    `keys` identify separate graphs. Each graph with at most `task_rows` links is solved in one
    task. Larger graphs, and the single graph given without keys, are contracted with joins.
    """
    links = materialize(to_undirected(links, keys))
    if not keys:
        return _components_by_contraction(links, keys)
    small, large = split_by_group_size(
        links, keys, rows_per_task(links.sparkSession, task_rows)
    )
    nodes = _in_tasks(small, keys)
    return (
        nodes
        if large is None
        else nodes.unionByName(_components_by_contraction(large, keys))
    )
