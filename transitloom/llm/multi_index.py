"""An inverted multi-index for exact inner product search within score ranges.

Each half of the dimensions has its own codebook, and a pair of centroids defines a cell. Rows are
hash-partitioned into shards by id, so dense cells and heavily duplicated vectors don't cause skew.
Each task searches one shard for one block of queries, and Spark merges the per-shard top results.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from transitloom.execution import materialize
from transitloom.llm.cell_search import (
    HIGHEST,
    LOWEST,
    Codebooks,
    Shard,
    as_matrix,
    assign_cells,
    nearest,
    to_padded_matrix,
)

_RESULT_COLUMNS = ["query_id", "window", "score", "vec_id"]
_QUERIES_PER_BATCH = 1024
_KMEANS_ITERATIONS = 10


def fit_codebook(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit at most `max_centroids` centroids using k-means with farthest-point initialisation."""
    centroids = [points[0]]
    distances = np.full(len(points), np.inf)
    while len(centroids) < max_centroids:
        distances = np.minimum(
            distances, np.linalg.norm(points - centroids[-1], axis=1)
        )
        if not distances.any():
            break
        centroids.append(points[distances.argmax()])
    centroids = np.array(centroids, np.float64)
    for _ in range(_KMEANS_ITERATIONS):
        membership = nearest(points, centroids) == np.arange(len(centroids))[:, None]
        membership = membership[membership.any(axis=1)]
        centroids = (membership / membership.sum(axis=1, keepdims=True)) @ points
    return centroids


def _search_block(
    codebooks: Codebooks, same_label: bool, k: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [np.zeros((len(_RESULT_COLUMNS), 0), np.int64)]
    shard = Shard(rows, codebooks) if len(rows) and len(queries) else None
    for batch in (
        queries.combine_chunks().to_batches(_QUERIES_PER_BATCH) if shard else []
    ):
        windows = batch["windows"]
        width = windows.value_lengths().to_numpy().max(initial=1)
        lows = to_padded_matrix(windows, windows.flatten().field("low"), width, HIGHEST)
        highs = to_padded_matrix(
            windows, windows.flatten().field("high"), width, LOWEST
        )
        vectors = as_matrix(batch["vector"], shard.dimensions)
        labels = batch["label"].to_numpy()
        query_indices, *hits = shard.search(vectors, labels, lows, highs, same_label, k)
        results.append(np.stack([batch["query_id"].to_numpy()[query_indices], *hits]))
    return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


class MultiIndex:
    """An index over rows with a unique bigint `vec_id`, bigint `label` and bigint array `vector`.

    Nulls are not allowed, and shorter vectors are zero-padded. `vectors_df` is scanned several
    times, so it should be materialized. Each codebook has up to `centroids` entries, fitted on at
    most `sample_rows` rows sampled by id hash. Every row is indexed and the radii are computed from
    all rows, so the sample only affects how much of a search can be pruned.

    Each task holds a shard of up to roughly `shard_rows` rows. The tuning parameters do not affect
    search results.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        centroids: int = 16,
        sample_rows: int = 4096,
        shard_rows: int = 100_000,
    ):
        row_count, max_length = vectors_df.agg(
            F.count("*"), F.max(size("vector"))
        ).first()
        dimensions = 2 * max(-(-(max_length or 0) // 2), 1)
        sample_table = (
            vectors_df.orderBy(xxhash64("vec_id"), "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        sample = as_matrix(sample_table["vector"].combine_chunks(), dimensions)
        halves = np.hsplit(sample if row_count else np.zeros((1, dimensions)), 2)
        codebooks = self.codebooks = tuple(
            fit_codebook(half, centroids) for half in halves
        )

        @arrow_udf("bigint")
        def compute_cell_ids(batch: pa.Array) -> pa.Array:
            return pa.array(assign_cells(as_matrix(batch, dimensions), codebooks))

        parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
        self._shards = max(-(-row_count // shard_rows), parallelism)
        self.rows = materialize(
            vectors_df.select(
                "vec_id", "label", "vector", compute_cell_ids("vector").alias("cell")
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        same_label: bool,
        queries_per_block: int = 50_000,
    ) -> DataFrame:
        """Return the top `k` rows in each score range of each query.

        Matches have the query's label if `same_label` is true, and any other label otherwise.

        Each query has a unique `query_id`, a `label`, a `vector` no longer than the indexed ones,
        and `windows`, an array of inclusive `low` and `high` score bounds. The result has
        `query_id`, `window` (0-based), `score`, `vec_id` and `rank` (1-based, by descending score
        and then id). `queries` is scanned twice and searched in blocks of about `queries_per_block`.
        """
        num_blocks = max(-(-queries.count() // queries_per_block), 1)
        index_df = self.rows.withColumn("shard", _hash_bucket("vec_id", self._shards))
        queries_df = queries.select(
            "query_id", "label", "vector", "windows"
        ).withColumns(
            {
                "block": _hash_bucket("query_id", num_blocks),
                "shard": _explode_range(self._shards),
            }
        )
        # Cost per group is rows times queries, so don't let Spark size partitions by bytes.
        num_partitions = self._shards * num_blocks
        index_df, queries_df = (
            df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for df in (
                index_df.withColumn("block", _explode_range(num_blocks)),
                queries_df,
            )
        )
        search = partial(_search_block, self.codebooks, same_label, k)
        matches_df = index_df.cogroup(queries_df).applyInArrow(
            lambda shard, block: search(shard, block),
            ", ".join(f"{c} bigint" for c in _RESULT_COLUMNS),
        )
        rank_window = Window.partitionBy("query_id", "window").orderBy(
            desc("score"), "vec_id"
        )
        return matches_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
