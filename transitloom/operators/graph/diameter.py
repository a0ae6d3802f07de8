"""Find the farthest pairs in graphs too large for one task, without searching from every node.

A node's eccentricity is its hop count to the farthest node. A search from s bounds it for every
node n: at least max(hops, e(s) - hops), and at most e(s) + hops. Searches from peripheral nodes
improve the best known pair, and searches from central nodes prune those that can't beat it (Takes
and Kosters, "Determining the diameter of small world networks", 2011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from transitloom.execution import materialize
from transitloom.operators.graph import paths

_GROWTH_FACTOR = 4


def _next_sources(
    bounds: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Per bucket with candidates, pick the most peripheral one and the most central unsearched node."""
    peripheral = F.min(when(col("is_open"), struct(-col("at_most"), "node")))["node"]
    central = F.min(struct("at_least", "node"))["node"]
    return (
        bounds.filter(~col("is_searched"))
        .groupBy(*keys, pmod(xxhash64("node"), lit(num_buckets)))
        .agg(peripheral.alias("outermost"), central.alias("innermost"))
        .filter(col("outermost").isNotNull())
        .select(*keys, explode(array_distinct(array("outermost", "innermost"))))
        .toDF(*keys, "source")
    )


def _eccentricity_bounds(
    distances: DataFrame, farthest: DataFrame, keys: Sequence[str]
) -> DataFrame:
    hops, eccentricity = col("hops"), col("reach")
    eccentricities = farthest.select(*keys, "source", hops.alias("reach"))
    return distances.join(eccentricities, [*keys, "source"]).select(
        *keys,
        "node",
        greatest(hops, eccentricity - hops).alias("at_least"),
        (eccentricity + hops).alias("at_most"),
        (hops == 0).alias("is_searched"),
    )


def _tighten_bounds(
    bounds: DataFrame, best: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge bounds per node; `is_open` if it could beat the best source or win a tie by name."""
    tightest = bounds.groupBy(*keys, "node").agg(
        F.max("at_least").alias("at_least"),
        F.min("at_most").alias("at_most"),
        bool_or("is_searched").alias("is_searched"),
    )
    upper_bound = col("at_most")
    hops = col("hops")
    is_candidate = (upper_bound > hops) | (
        (upper_bound == hops) & (col("node") < col("source"))
    )
    flagged = tightest.join(best.drop("node"), list(keys)).withColumn(
        "is_open", is_candidate
    )
    return flagged.drop("source", "hops")


def select_farthest_pair(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the pair with the most `hops` per key; ties go to the smallest `source` and `node`."""
    fields = [name for name in ("source", "node", "hops") if name not in keys]
    best = pairs.groupBy(*keys).agg(F.min(struct(-col("hops"), *fields)).alias("best"))
    return best.select(*keys, *(f"best.{name}" for name in fields))


def farthest_pairs(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the smallest (`source`, `node`) pair with the most `hops` for each key.

    Each key must be a connected graph. The result is exact. Chains and trees need few searches.
    Where bounds are weak, as on a ring, all nodes are searched, in log n batches of growing size.
    """
    contraction = paths.contract_with_paths(
        edges.select(*keys, "src", "dst"), keys, with_path=False
    )
    sources = materialize(edges.groupBy(*keys).agg(F.min("src").alias("source")))
    best, bounds, num_buckets = None, None, 1
    while best is None or not sources.isEmpty():
        shortest_paths = paths.ways_from(contraction, sources, keys, with_path=False)
        distances = shortest_paths.select(*keys, "source", "node", "hops")
        pairs = materialize(select_farthest_pair(distances, [*keys, "source"]))
        new_bounds = _eccentricity_bounds(distances, pairs, keys)
        if best is not None:
            pairs = pairs.unionByName(best)
            new_bounds = new_bounds.unionByName(bounds.drop("is_open"))
        best = materialize(select_farthest_pair(pairs, keys))
        bounds = materialize(_tighten_bounds(new_bounds, best, keys))
        sources = materialize(_next_sources(bounds, keys, num_buckets))
        num_buckets *= _GROWTH_FACTOR
    return best
