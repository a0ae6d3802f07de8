"""Contract graphs to their cores by removing nodes of degree one or two.

Transport networks are mostly chains and trees, which a search traverses one edge per iteration.
Each round removes an independent set of about a third of these nodes and bypasses them with
shortcuts (Miller and Reif, "Parallel tree contraction", 1985). Chains, trees and rings of n nodes
are eliminated in about log n rounds, and results on the core can be propagated back through them.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    xxhash64,
)

from transitloom.execution import materialize


class Contraction(NamedTuple):
    """The remaining `core` edges and the nodes removed in each of the `rounds`.

    Each removed `node` has `links`: its one or two edges at the time of removal, sorted by `dst`.
    """

    rounds: list[DataFrame]
    core: DataFrame


def _removable_nodes(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Select an independent set of nodes of degree <= 2, ranking leaves first, then randomly."""
    link = struct(
        "dst", *(name for name in edges.columns if name not in [*keys, "src", "dst"])
    )
    low_degree = (
        edges.groupBy(*keys, "src")
        .agg(count("*").alias("degree"), array(F.min(link), F.max(link)).alias("links"))
        .filter(col("degree") <= 2)
        .withColumn("links", F.slice("links", 1, col("degree").cast("int")))
    )
    priority = struct("degree", xxhash64("src", lit(seed)), "src", "links")
    neighbourhood = explode(array_append("links.dst", col("src")))
    return (
        low_degree.select(*keys, neighbourhood.alias("node"), priority.alias("claim"))
        .groupBy(*keys, "node")
        .agg(F.min("claim").alias("claim"))
        .filter(col("claim.src") == col("node"))
        .select(*keys, "node", "claim.links")
    )


def contract(
    edges: DataFrame,
    keys: Sequence[str],
    build_shortcut: Callable[[Column, Column], list[Column]],
    merge_edges: Callable[[DataFrame], DataFrame],
) -> Contraction:
    """Contract graphs given as distinct, bidirectional edges (`src`, `dst`) with attribute columns.

    `build_shortcut` takes the two links of a `node` and returns the attributes of the shortcut
    from the first neighbour to the second. `merge_edges` merges parallel edges into one. Self-loops
    are dropped. Whatever remains after a logarithmic number of rounds stays in the core.
    """
    edges = materialize(edges.filter(col("src") != col("dst")))
    links, rounds = col("links"), []
    shortcuts = [
        struct(
            start["dst"].alias("src"),
            end["dst"].alias("dst"),
            *build_shortcut(start, end)
        )
        for start, end in [(links[0], links[1]), (links[1], links[0])]
    ]
    for seed in range(2 * edges.count().bit_length()):
        removed = materialize(_removable_nodes(edges, keys, seed))
        if removed.isEmpty():
            break
        rounds.append(removed)
        for end in ("src", "dst"):
            edges = edges.join(
                removed.withColumnRenamed("node", end), [*keys, end], "left_anti"
            )
        new_edges = removed.filter(size(links) == 2).select(
            *keys, inline(array(*shortcuts))
        )
        edges = materialize(merge_edges(edges.unionByName(new_edges)))
    return Contraction(rounds, edges)
