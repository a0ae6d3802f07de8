"""Importance resampling to select documents that resemble a target corpus.

Both corpora are represented by bucket counts of hashed word n-grams. A document's weight is the
target-to-source log-likelihood ratio of its n-grams. Taking the top weights after adding Gumbel
noise samples without replacement (Xie et al., "Data selection for language models via importance
resampling", 2023). Log values are stored as fixed-point integers (thousandths), so sums are exact
and the sample does not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    floor,
    isnull,
    left,
    lit,
    ln,
    sha2,
    struct,
    when,
    zeroifnull,
)

from transitloom.execution import run_concurrently, materialize
from transitloom.llm.expressions import null_to_empty
from transitloom.llm.hashed_runs import ngram_checksums
from transitloom.llm.portions import batch_by_bytes
from transitloom.llm.selection import key_at_rank, key_columns
from transitloom.operators.ordered import number_rows

MAX_BUCKETS = 1 << 22

_FIXED_POINT_SCALE = 1000
_RESULT_COLUMNS = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]


@dataclass(frozen=True)
class Features:
    """Hashed n-gram features of up to `max_words` words, bucketed by CRC-32 modulo `buckets`.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    max_words: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need a word, and from 1 to {MAX_BUCKETS} buckets."
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the text index and bucket of every n-gram."""
        for text_indices, checksums in ngram_checksums(texts, self.max_words):
            yield text_indices, checksums % self.buckets


def bucket_counts(corpus: DataFrame, features: Features) -> np.ndarray:
    """Count features per bucket across the corpus, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for texts in batch_by_bytes(batch.column(0)):
                for _, buckets in features.of(texts):
                    counts += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
        )

    texts_df = corpus.select(null_to_empty("text").cast("binary").alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "bucket bigint, features bigint"
    )
    bucket_ids, totals = (
        partial_counts_df.groupBy("bucket").sum("features").toArrow().columns
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_ids.to_numpy()] = totals.to_numpy()
    return counts


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point target-to-source log ratio, with add-one smoothing."""
    source, target = source + 1.0, target + 1.0
    ratios = (target * source.sum()) / (source * target.sum())
    return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: Features
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_features` and `weight` (its summed log ratios)."""

    def compute_sums(texts: pa.Array) -> np.ndarray:
        counts = []
        weights = np.zeros(len(texts), np.int64)
        for text_indices, buckets in features.of(texts):
            offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            counts.append(np.diff(offsets))
            weights += np.diff(
                np.append(0, np.cumsum(log_ratios.take(buckets)))[offsets]
            )
        return np.stack([counts[0], sum(counts), weights])

    @arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def sum_log_ratios(texts: pa.Array) -> pa.Array:
        sums = np.hstack(
            [np.zeros((3, 0), np.int64), *map(compute_sums, batch_by_bytes(texts))]
        )
        return pa.StructArray.from_arrays(list(sums), _RESULT_COLUMNS[1:4])

    weighted_df = docs.select(
        "doc_id", sum_log_ratios(null_to_empty("text").cast("binary")).alias("sums")
    )
    return weighted_df.select("doc_id", "sums.*")


def gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise in thousandths from the first 32 bits of SHA-256(`<seed>:<doc_id>`)."""
    digest = sha2(
        concat(lit(f"{seed}:"), null_to_empty(col("doc_id").cast("string"))), 256
    )
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))


def draw(weighted_df: DataFrame, percent: int, min_words: int, seed: int) -> DataFrame:
    """Add `score` to every row and `rank` to sampled rows. Only sampled rows are globally sorted."""
    sort_keys = {
        "falling_score": -col("score"),
        "lacks_id": isnull("doc_id").cast("bigint"),
        "known_id": zeroifnull(col("doc_id").cast("bigint")),
    }
    scored_df = weighted_df.withColumn(
        "score", col("weight") + gumbel_noise(seed)
    ).withColumns(sort_keys)
    scored_df = materialize(scored_df.sortWithinPartitions("falling_score"))
    unranked_df = scored_df.withColumn("rank", lit(None).cast("bigint"))
    is_eligible = col("n_words") >= min_words
    keys = scored_df.filter(is_eligible).select(*sort_keys)
    if not (sample_size := percent * keys.count() // 100):
        return unranked_df.select(*_RESULT_COLUMNS)

    row_key, cutoff = key_columns(keys, key_at_rank(keys, sample_size))
    is_selected = is_eligible & (row_key <= cutoff)
    # Break ties between duplicates by position in the materialized table, so they don't need to be
    # in the same partition.
    row_position = struct("_metadata.file_name", "_metadata.row_index")
    selected_df = scored_df.withColumn("place", row_position).filter(is_selected)
    ranked_df = number_rows(
        selected_df, [], [*sort_keys, "n_features", "place"], "rank", start=1
    )
    ranked_df = ranked_df.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return ranked_df.select(*_RESULT_COLUMNS).unionByName(
        unranked_df.filter(~is_selected).select(*_RESULT_COLUMNS)
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    features: Features = Features(),
) -> DataFrame:
    """Sample `percent` (rounded down) of documents with at least `min_words` to resemble `target`.

    Returns `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` for every row. `rank`
    numbers sampled rows from 1 by descending score and is null otherwise. Ties are broken by
    ascending ID, nulls last. Texts are never truncated, and null text has no features and weight 0.
    Duplicate rows are each counted and sampled, up to the sample size. An empty target is treated
    as a uniform distribution over the buckets.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw must be from 0 to 100 percent.")
    counts = run_concurrently(
        docs.sparkSession,
        lambda: bucket_counts(docs, features),
        lambda: bucket_counts(target, features),
    )
    return draw(
        compute_importance_weights(docs, bucket_log_ratios(*counts), features),
        percent,
        min_words,
        seed,
    )
