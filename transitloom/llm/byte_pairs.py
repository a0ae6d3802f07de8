"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in a corpus only once.

    documents -> pre-tokens -> dictionary-encoded blocks: distinct words and an index per position
    distinct words -> shuffled by hash bucket -> encoded once per bucket
    token IDs -> joined back to their block -> expanded by position

A block holds a few million pre-tokens from adjacent documents. Deduplicating it before the shuffle
means that even the most frequent word is shuffled once per block, and positions are never shuffled.
A block's words for one bucket are shuffled as a single row, a word group (see the `parcels`
column), and so are their token IDs.
"""

import base64
import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from transitloom.execution import materialize, new_scratch_path
from transitloom.llm.bucketed import BucketedFolder, get_shuffle_partitions
from transitloom.llm.expressions import to_java_pattern, null_to_empty

Batches = Iterator[pa.RecordBatch]

# Matches contractions, then letters, numbers or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 32 << 20

_BLOCK_SCHEMA = """block bigint, doc_ids array<bigint>, word_counts array<int>, positions binary,
    word_buckets binary, parcels array<struct<bucket: int, words: binary>>"""
_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_WORD_GROUP_TYPE = pa.struct([("bucket", pa.int32()), ("words", pa.binary())])
# Safe delimiters: this byte never occurs in UTF-8, and this ID never occurs in a vocabulary.
_BETWEEN_WORDS, _END_OF_WORD = b"\xff", -1
_WORDS_PER_BATCH = 250_000
_MAX_CACHED_WORDS = 2_000_000
_TOKENS_PER_ROW = 8


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ID (also the merge rank), and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError("The vocabulary is too large to send to every executor.")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging adjacent pairs, lowest rank first and then leftmost."""
    if word in ranks:
        return [ranks[word]]
    # Segments are indexed by start offset. An end of 0 marks a segment merged into its predecessor.
    ends = list(range(1, len(word) + 2))
    prev_starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int) -> None:
        end = ends[middle]
        if (
            start >= 0
            and end <= len(word)
            and (rank := ranks.get(word[start:end])) is not None
        ):
            heapq.heappush(heap, (rank, start, middle, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start], start)
            push_candidate(start, end)
    return [ranks[word[start:end]] for start, end in enumerate(ends[:-1]) if end]


def _pack_ints(values: np.ndarray) -> bytes:
    """Serialize as int32 with bytes grouped by significance, so small values compress well."""
    return values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_ints(data: pa.Buffer | bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _split_row_ranges(
    lengths: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split rows into balanced ranges, each with a total length of up to about `target_size`."""
    range_size = lengths.sum() // (lengths.sum() // target_size + 1) + 1
    starts = np.flatnonzero(
        np.diff(_offsets(lengths)[:-1] // range_size, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(lengths)])


def _build_block(docs: pa.RecordBatch, block_id: int, buckets: int) -> pa.RecordBatch:
    dict_encoded = pc.dictionary_encode(docs["words"].flatten())
    indices = dict_encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(indices), kind="stable")
    words = dict_encoded.dictionary.take(frequency_order).cast(pa.binary()).to_pylist()
    word_buckets = np.fromiter(map(zlib.crc32, words), np.int64) % buckets
    words_by_bucket: dict[int, list[bytes]] = {}
    for word, bucket in zip(words, word_buckets.tolist()):
        words_by_bucket.setdefault(bucket, []).append(word)
    groups = [
        (bucket, _BETWEEN_WORDS.join(group))
        for bucket, group in words_by_bucket.items()
    ]
    return pa.record_batch(
        {
            "block": pa.array([block_id], pa.int64()),
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "word_counts": pa.ListArray.from_arrays(
                [0, len(docs)], docs["words"].value_lengths()
            ),
            "positions": [
                _pack_ints(np.argsort(frequency_order).astype(np.int32)[indices])
            ],
            "word_buckets": [_pack_ints(word_buckets)],
            "parcels": pa.array([groups], pa.list_(_WORD_GROUP_TYPE)),
        }
    )


def _to_blocks(block_words: int, buckets: int, batches: Batches) -> Batches:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for docs in batches:
        for start, end in _split_row_ranges(
            docs["words"].value_lengths().to_numpy(), block_words
        ):
            yield _build_block(docs[start:end], next(block_ids), buckets)


def _encode_word_groups(ranks: Broadcast, batches: Batches) -> Batches:
    """Encode word groups. The input is sorted by bucket, so only one bucket's words are cached.

    The cache is also cleared if it grows too large, in which case some words are encoded again.
    """
    current_bucket = None
    cache = {}
    vocab = ranks.value
    for batch in batches:
        encoded = []
        for bucket, group in zip(batch["bucket"].to_pylist(), batch["words"]):
            if bucket != current_bucket or len(cache) > _MAX_CACHED_WORDS:
                current_bucket, cache = bucket, {}
            words = group.as_py().split(_BETWEEN_WORDS)
            for word in set(words).difference(cache):
                cache[word] = np.array(
                    [*merge_pairs(word, vocab), _END_OF_WORD], "<i4"
                ).tobytes()
            ids = np.frombuffer(b"".join(map(cache.get, words)), "<i4")
            encoded.append(_pack_ints(ids - _END_OF_WORD))
        yield batch.drop_columns("words").append_column(
            "ids", pa.array(encoded, pa.binary())
        )


def _block_to_documents(block: pa.StructScalar) -> Batches:
    packed_ids = [group["ids"] for group in block["answers"].as_py() or []]
    ids = (
        np.concatenate([_unpack_ints(packed) for packed in packed_ids or [b""]])
        + _END_OF_WORD
    )
    is_end = ids == _END_OF_WORD
    ids_by_bucket = pa.ListArray.from_arrays(
        _offsets(np.diff(np.flatnonzero(is_end), prepend=-1) - 1).astype(np.int32),
        ids[~is_end],
    )
    bucket_order = np.argsort(
        _unpack_ints(block["word_buckets"].as_buffer()), kind="stable"
    )
    ids_by_word = ids_by_bucket.take(np.argsort(bucket_order))

    positions = _unpack_ints(block["positions"].as_buffer())
    word_counts = block["word_counts"].values.to_numpy()
    word_offsets = _offsets(word_counts)
    for start, end in _split_row_ranges(word_counts, _WORDS_PER_BATCH):
        ordered_ids = ids_by_word.take(
            positions[word_offsets[start] : word_offsets[end]]
        )
        doc_offsets = ordered_ids.offsets.take(
            word_offsets[start : end + 1] - word_offsets[start]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].values[start:end],
                "token_ids": pa.ListArray.from_arrays(doc_offsets, ordered_ids.values),
            }
        )


def _to_documents(batches: Batches) -> Batches:
    for blocks in batches:
        for block in blocks.to_struct_array():
            yield from _block_to_documents(block)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_words: int = 3_000_000,
    buckets: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id` and the `token_ids` of its full text, without special tokens.

    Null or empty text produces no tokens. Rows with null or duplicate IDs remain separate. Each
    task holds one block of about `block_words` pre-tokens, or the distinct words of one bucket.
    `buckets` defaults to four per shuffle partition.
    """
    spark = docs.sparkSession
    partitions = get_shuffle_partitions(spark)
    pre_tokens = regexp_extract_all(
        null_to_empty("text"), lit(to_java_pattern(vocabulary.pattern)), 0
    )
    words = docs.select(col("doc_id").cast("bigint"), pre_tokens.alias("words"))
    # Write the blocks so that retried tasks read the same data, and bucket them to avoid a shuffle.
    blocks = BucketedFolder(
        spark, new_scratch_path(spark, "blocks"), _BLOCK_SCHEMA, "block", partitions
    )
    blocks.append(
        words.mapInArrow(
            partial(_to_blocks, block_words, buckets or 4 * partitions), _BLOCK_SCHEMA
        )
    )

    ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    encoded_groups = (
        blocks.read()
        .select("block", inline("parcels"))
        .repartition(partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_encode_word_groups, ranks), "block bigint, bucket int, ids binary"
        )
        .groupBy("block")
        .agg(sort_array(collect_list(struct("bucket", "ids"))).alias("answers"))
    )
    joined = (
        blocks.read()
        .drop("parcels")
        .join(encoded_groups.hint("merge"), "block", "left")
    )
    return joined.mapInArrow(_to_documents, _ENCODED_SCHEMA)


def _first_chunk_indices(chunks: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(chunks["row"].is_valid())


def _concatenate_chunks(chunks: pa.Table) -> pa.RecordBatch:
    starts = _first_chunk_indices(chunks)
    offsets = np.append(starts, len(chunks)).astype(np.int32)
    chunk_counts = np.diff(offsets)
    row_numbers = chunks["row_no"].to_numpy()
    remaining = (
        np.repeat(offsets[1:], chunk_counts) - np.arange(offsets[0], len(chunks)) - 1
    )
    row_numbers_match = np.array_equal(
        row_numbers, np.repeat(row_numbers[starts], chunk_counts)
    )
    if not (row_numbers_match and np.array_equal(chunks["to_come"], remaining)):
        raise RuntimeError(
            "The pieces of a row were parted or reordered while being decoded."
        )
    chunks_by_row = pa.ListArray.from_arrays(
        offsets, chunks["decoded"].combine_chunks()
    )
    rows = chunks["row"].take(starts).combine_chunks()
    return pa.record_batch({"row": rows, "decoded": pc.binary_join(chunks_by_row, b"")})


def _concatenate_batches(batches: Batches) -> Batches:
    """Concatenate each row's consecutive chunks. Only the first chunk has a non-null `row`."""
    pending: list[pa.RecordBatch] = []
    for chunks in batches:
        starts = _first_chunk_indices(chunks)
        if len(starts):
            complete = pa.Table.from_batches([*pending, chunks[: starts[-1]]])
            pending, chunks = [], chunks[starts[-1] :]
            if len(complete):
                yield _concatenate_chunks(complete)
        pending.append(chunks)
    if pending:
        yield _concatenate_chunks(pa.Table.from_batches(pending))


def build_token_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build a lookup table from `token_id` to `token` bytes."""
    ids = pa.array(vocabulary.ranks.values(), pa.int32())
    return spark.createDataFrame(
        pa.table({"token_id": ids, "token": list(vocabulary.ranks)})
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `token_ids` with a binary `decoded` column, which can be cast to get the text.

    Null IDs are treated as empty, and out-of-vocabulary IDs raise an error. The IDs are exploded
    into small chunks and joined with the token table. `Vocabulary` limits that table's size, so it
    is broadcast, which avoids a shuffle and keeps each document's tokens contiguous and in order.
    If the session disables hints, the chunks are re-sorted. Chunk order is always validated.
    """
    spark = encoded.sparkSession
    may_shuffle = spark.conf.get("spark.sql.optimizer.disableHints").lower() == "true"
    last_index = greatest(size("token_ids") - 1, lit(0))
    starts = explode(sequence(lit(0), last_index, lit(_TOKENS_PER_ROW))).alias("start")
    payload = struct("*").withField("token_ids", lit(True)).alias("row")
    numbered = encoded.select(
        payload, "token_ids", monotonically_increasing_id().alias("row_no")
    )
    start = col("start")
    offsets = range(_TOKENS_PER_ROW)
    chunks = (materialize(numbered) if may_shuffle else numbered).select("*", starts)
    chunks = chunks.select(
        when(start == 0, col("row")).alias("row"),
        "row_no",
        floor((last_index - start) / _TOKENS_PER_ROW).cast("int").alias("to_come"),
        *(get("token_ids", start + n).cast("int").alias(f"id_{n}") for n in offsets),
    )
    lookup = build_token_table(spark, vocabulary)
    tokens = []
    for n in offsets:
        chunks = chunks.join(
            broadcast(lookup.toDF(f"id_{n}", f"token_{n}")), f"id_{n}", "left"
        )
        oov_error = raise_error(
            concat(lit("There is no token with the id "), f"id_{n}")
        )
        tokens.append(coalesce(f"token_{n}", when(isnull(f"id_{n}"), b""), oov_error))
    decoded = chunks.select(
        "row", concat(*tokens).alias("decoded"), "row_no", "to_come"
    )
    if may_shuffle:
        decoded = decoded.repartition("row_no").sortWithinPartitions(
            "row_no", desc("to_come")
        )
    reassembled = decoded.mapInArrow(_concatenate_batches, decoded.schema[:2])
    row = col("row").withField("decoded", col("decoded")).dropFields("token_ids")
    return reassembled.select(row.alias("row")).select("row.*")
