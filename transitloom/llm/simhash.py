"""Near-duplicate detection using a meet-in-the-middle join on SimHash fingerprints.

Two fingerprints within Hamming distance r share a bit-flipped variant that lies within half that
distance of both. Each distinct fingerprint is therefore exploded into its variants, which serve as
the join key. The number of fingerprints that can share a variant is bounded, so heavily duplicated
texts do not create hot keys.
"""

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    shiftleft,
    struct,
)

from transitloom.execution import materialize
from transitloom.llm.expressions import null_to_empty
from transitloom.llm.identity import identity, select_by_identity
from transitloom.operators.graph.components import component_labels
from transitloom.operators.rows import with_group_totals

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_VARIANTS_PER_TASK = 4_000_000
_TASKS_PER_PASS = 4096
# Beyond 2 ** 8 passes, rescanning the fingerprints would cost as much as processing their variants.
_MAX_STRIPES = 8


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hash_iter = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)
    )
    hashes = np.fromiter(hash_iter, np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text with fewer than
    `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def _stripe_masks(num_stripes: int) -> list[int]:
    """Return bitmasks that assign fingerprint bits round-robin to `num_stripes` stripes."""
    return [
        sum(1 << bit for bit in range(i, _BITS, num_stripes))
        for i in range(num_stripes)
    ]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _masks_by_partition(max_flips: int, stripes: list[int]) -> Column:
    """Build a constant array of each partition's masks with at most `max_flips` bits set."""
    partitions = [[] for _ in range(1 << len(stripes))]
    for flips in range(max_flips + 1):
        for bits in combinations(range(_BITS), flips):
            mask = sum(1 << bit for bit in bits)
            index = sum(
                (mask & stripe).bit_count() % 2 << i for i, stripe in enumerate(stripes)
            )
            partitions[index].append(_to_signed_int64(mask))
    return from_json(lit(str(partitions)), "array<array<bigint>>")


def _find_colliding_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_tasks: int,
    stripes: list[int],
    partition: int,
) -> DataFrame:
    """Return the distinct (`src`, `dst`) pairs that share a variant in the given partition.

    A value's partition is determined by the parity of each stripe. A variant's partition is thus
    the XOR of its fingerprint's and mask's partitions, so other partitions' variants are never
    generated.
    """
    radius, extra_flip = divmod(max_distance, 2)
    fp, mask = col("fingerprint"), col("mask")
    parities = (
        bit_count(fp.bitwiseAND(_to_signed_int64(stripe))) % 2 for stripe in stripes
    )
    fp_partition = sum(
        (shiftleft(parity, i) for i, parity in enumerate(parities)), lit(0)
    )
    repartitioned = fingerprints.select(fp).repartition(num_tasks, fp)

    def generate_variants(max_flips: int) -> DataFrame:
        masks = _masks_by_partition(max_flips, stripes)[
            fp_partition.bitwiseXOR(partition)
        ]
        exploded = repartitioned.select(fp, explode(masks).alias("mask"))
        filtered = exploded.filter(
            (bit_count(mask) <= radius) | (fp.bitwiseAND(mask) == mask)
        )
        variant = fp.bitwiseXOR(mask).alias("variant")
        return filtered.select(variant, fp).repartition(num_tasks, "variant")

    hubs = generate_variants(radius).groupBy("variant").agg(F.min(fp).alias("hub"))
    collisions = generate_variants(radius + extra_flip).join(
        hubs.hint("shuffle_hash"), "variant"
    )
    endpoints = least(fp, "hub").alias("src"), greatest(fp, "hub").alias("dst")
    return collisions.filter(fp != col("hub")).select(*endpoints).distinct()


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    variants_per_pass: int | None = None,
) -> DataFrame:
    """Build (`src`, `dst`) edges connecting all distinct fingerprints within `max_distance` bits.

    Each `fingerprint` emits its full Hamming ball of radius `max_distance // 2`. An odd distance
    requires one extra flip on one side. In any such pair, one fingerprint has most of the differing
    bits set, so only the extra variants that clear bits are needed, which prunes three quarters of
    them.

    All fingerprints that share a variant are within range of the smallest one whose ball contains
    it, so they are paired with that hub instead of with each other. The connected components are
    the same.

    Variants are shuffled in up to 256 passes of about `variants_per_pass` each (by default, enough
    for a few thousand tasks). Each pass materializes its pairs. The number of passes does not
    affect the result.
    """
    radius, extra_flip = divmod(max_distance, 2)
    fanout = sum(math.comb(_BITS, flips) for flips in range(radius + 1))
    fanout += extra_flip * math.comb(_BITS // 2, radius + 1)
    total_variants = fingerprints.count() * fanout
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    pass_size = (
        variants_per_pass or max(_TASKS_PER_PASS, 2 * parallelism) * _VARIANTS_PER_TASK
    )
    stripes = _stripe_masks(
        min((total_variants // pass_size).bit_length(), _MAX_STRIPES)
    )
    num_passes = 1 << len(stripes)
    num_tasks = max(
        parallelism, math.ceil(total_variants / num_passes / _VARIANTS_PER_TASK)
    )

    pair_dfs = (
        _find_colliding_pairs(fingerprints, max_distance, num_tasks, stripes, i)
        for i in range(num_passes)
    )
    pairs = (
        reduce(DataFrame.union, map(materialize, pair_dfs)).distinct()
        if stripes
        else next(pair_dfs)
    )
    return pairs.filter(bit_count(col("src").bitwiseXOR(col("dst"))) <= max_distance)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's `doc_id`, `fingerprint`, `component_id` (the smallest ID in its component)
    and `first` (the identity of the component's representative row). `component_id` is null only
    if all IDs in the component are null.

    Blank texts share fingerprint 0 and are matched like any other text. Texts are fingerprinted
    without truncation, in time and memory linear in their length.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(identity(), fingerprint_col))
    sort_key = struct(col("identity.doc_id").isNull().alias("unnamed"), "identity")
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )

    edges = materialize(near_duplicate_edges(nodes, max_distance))
    labels = component_labels(edges).withColumnRenamed("node", "fingerprint")
    connected = with_group_totals(
        materialize(nodes.join(labels, "fingerprint")),
        ["label"],
        F.min("own").alias("least"),
    )
    groups = nodes.join(
        connected.select("fingerprint", "least"), "fingerprint", "left"
    ).select("fingerprint", coalesce("least", "own")["identity"].alias("first"))
    return hashed_docs.join(materialize(groups), "fingerprint").select(
        "identity.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID and retaining all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_by_identity(docs, groups.select(col("first").alias("identity")))
