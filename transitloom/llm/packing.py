"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from transitloom.execution import materialize
from transitloom.operators.ordered import number_rows

MAX_LENGTH = 2048
TOKEN_BUDGET = 65_536
BUCKETS = 16


@dataclass(frozen=True)
class Bucket:
    """A group of sequences padded to the same length, with batch ids starting at `first_batch`."""

    padded_length: int
    batch_size: int
    first_batch: int


def optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` padded lengths that fit all sequences with minimal padding.

    Uses dynamic programming: `cost[j]` is the minimum padded token count for the j shortest lengths
    with the buckets so far. The optimal start of the last bucket is non-decreasing in j, so divide
    and conquer adds each bucket in O(n log n).
    """
    lengths = sorted(histogram)
    prefix_counts = np.cumsum([0] + [histogram[length] for length in lengths])
    cost = prefix_counts * np.array([0] + lengths)
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_cost = np.zeros_like(cost)
        best_starts = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = (
                    cost[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                best = min_start + int(totals.argmin())
                next_cost[end], best_starts[end] = totals[best - min_start], best
                stack += [
                    (low, end - 1, min_start, best),
                    (end + 1, high, best, max_start),
                ]
        cost = next_cost
        backpointers.append(best_starts)

    ends = [len(lengths)]
    for best_starts in reversed(backpointers):
        ends.append(best_starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def plan_buckets(
    histogram: dict[int, int], buckets: int, token_budget: int
) -> list[Bucket]:
    """Return the optimal buckets, each with the largest batch size that fits `token_budget`."""
    plan, num_batches, prev_boundary = [], 0, 0
    for boundary in optimal_boundaries(histogram, buckets):
        bucket = Bucket(boundary, token_budget // boundary, num_batches)
        num_sequences = sum(
            count
            for length, count in histogram.items()
            if prev_boundary < length <= boundary
        )
        num_batches, prev_boundary = (
            num_batches + -(-num_sequences // bucket.batch_size),
            boundary,
        )
        plan.append(bucket)
    return plan


def _split_into_sequences(
    docs_df: DataFrame, n_tokens: Column, max_length: int, *extra_cols: str
) -> DataFrame:
    total = col("total")
    token_count = greatest(n_tokens.cast("bigint"), lit(0)).alias("total")
    starts = sequence(lit(0), greatest(total - 1, lit(0)), lit(max_length))
    sequences_df = docs_df.select("doc_id", token_count, *extra_cols).select(
        "*", posexplode(starts).alias("piece", "first_token")
    )
    length = least(total - col("first_token"), lit(max_length))
    return sequences_df.select(
        "doc_id", "piece", "first_token", length.alias("n_tokens"), *extra_cols
    )


def _validate_packing_args(max_length: int, token_budget: int, buckets: int) -> None:
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and a budget that holds the longest sequence."
        )


def _assign_batch_slots(
    sequences_df: DataFrame, token_budget: int, buckets: int, *tiebreak_cols: str
) -> DataFrame:
    """Assign a bucket, batch and slot to each row of the materialized `sequences_df`.

    `tiebreak_cols` break ties in the sort order within a bucket.
    """
    non_empty_df = sequences_df.filter(col("n_tokens") > 0)
    plan = plan_buckets(
        dict(non_empty_df.groupBy("n_tokens").count().collect()), buckets, token_budget
    )

    def get_plan_array(field: str) -> Column:
        return lit([getattr(bucket, field) for bucket in plan]).cast("array<bigint>")

    boundaries_below = F.filter(
        get_plan_array("padded_length"), lambda boundary: boundary < col("n_tokens")
    )
    sort_keys = [
        xxhash64("doc_id", "piece"),
        "doc_id",
        "piece",
        "n_tokens",
        *tiebreak_cols,
    ]
    ranked_df = number_rows(
        non_empty_df.withColumn("bucket", size(boundaries_below)),
        ["bucket"],
        sort_keys,
        "rank",
    )
    bucket, rank = col("bucket"), col("rank")
    batch_size = get_plan_array("batch_size")[bucket]
    assigned_df = ranked_df.select(
        *sequences_df.columns,
        bucket,
        get_plan_array("padded_length")[bucket].alias("padded_length"),
        (
            get_plan_array("first_batch")[bucket]
            + call_function("div", rank, batch_size)
        ).alias("batch_id"),
        (rank % batch_size).alias("slot"),
    )
    return assigned_df.unionByName(
        sequences_df.filter(col("n_tokens") == 0), allowMissingColumns=True
    )


def pack_batches(
    docs_df: DataFrame,
    n_tokens: Column,
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Pack all documents into batches of at most `token_budget` tokens, including padding.

    `n_tokens` is the document length, for example from `count_tokens`. Documents longer than
    `max_length` are split into multiple sequences, never truncated.

    The result has one row per sequence: `doc_id`, `piece`, `first_token`, `n_tokens`, `bucket`,
    `padded_length`, `batch_id` and `slot`. Batch ids are consecutive from 0, and only the last
    batch of a bucket may be partial. Within a bucket, sequences are ordered by a hash of their id,
    which mixes sources deterministically. Duplicate rows are packed separately. A document with no
    tokens or a null length yields one row whose last four columns are null.

    Only the length histogram, at most `max_length` rows, is collected to the driver. Row numbering
    within a bucket is distributed across tasks, so buckets can be any size.
    """
    _validate_packing_args(max_length, token_budget, buckets)
    return _assign_batch_slots(
        materialize(_split_into_sequences(docs_df, n_tokens, max_length)),
        token_budget,
        buckets,
    )


def pack_token_ids(
    encoded_df: DataFrame,
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Pack `doc_id` and `token_ids` rows like `pack_batches`, keeping each sequence's `token_ids`.

    The output is ready for training. Slots are assigned without the token ids, which are joined
    back afterwards and so shuffled only once. The join key is the row's position in the
    materialized table, so null or duplicate document ids cannot cause mismatches.
    """
    _validate_packing_args(max_length, token_budget, buckets)
    token_slice = F.slice("token_ids", col("first_token") + 1, col("n_tokens"))
    split_df = _split_into_sequences(
        encoded_df, size("token_ids"), max_length, "token_ids"
    ).withColumn("token_ids", coalesce(token_slice, array()))
    materialized_df = materialize(split_df.withColumn("content", xxhash64("token_ids")))
    row_id = concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    sequences_df = materialized_df.withColumn("row", row_id)
    slots_df = _assign_batch_slots(
        sequences_df.drop("token_ids"), token_budget, buckets, "content", "row"
    )
    return slots_df.join(sequences_df.select("row", "token_ids"), "row").drop(
        "row", "content"
    )
