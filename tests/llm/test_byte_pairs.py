"""Test that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PySparkException

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from transitloom.llm import byte_pairs, queries
from transitloom.llm.byte_pairs import Vocabulary, decode, encode, merge_pairs

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_vocabulary_and_encoder(name: str):
    vocabulary = Vocabulary.from_rank_file(
        f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken"
    )
    encoding = tiktoken.Encoding(
        name,
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return vocabulary, encoding.encode_ordinary


def test_query_matches_tiktoken(spark, sample_dir):
    _, reference_encode = build_vocabulary_and_encoder("byte_bpe_50k")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := reference_encode(row["text"] or "")),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256((row["text"] or "").encode()).hexdigest(),
        }
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        collect_rows(queries.byte_pair_round_trip(spark, sample_dir)), expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_edge_case_rows_round_trip_across_blocks(spark, name):
    vocabulary, reference_encode = build_vocabulary_and_encoder(name)
    parts = [
        *"   \n\n\t\r'sStdaé1٣²!😀漢\u00a0\u2003\x1f\x85\u0301",
        "'ll",
        "<|endoftext|>",
        " the",
    ]
    # Letters and digits added in recent Unicode versions.
    parts += ["\U0001e4d0", "\U0001e4f1", "\U00031350", "\u0870"]
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(parts, k=n % 70))) for n in range(100, 600)),
    ]
    encoded = encode(documents(spark, rows), vocabulary, block_words=900, buckets=5)
    expected = [
        {
            "doc_id": doc_id,
            "ids": reference_encode(text or ""),
            "decoded": (text or "").encode(),
        }
        for doc_id, text in rows
    ]
    decoded = decode(encoded.withColumn("ids", encoded["token_ids"]), vocabulary)
    assert_same_rows(collect_rows(decoded), expected)


def test_decode_with_broadcast_joins_disabled(spark):
    session = spark.newSession()
    vocabulary = Vocabulary(BYTE_RANKS)
    session.conf.set("spark.sql.optimizer.disableHints", True)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [generate_text(5 * n, n).encode() for n in range(20)]
    rows = [(n, list(text)) for n, text in enumerate(texts)]
    encoded = session.createDataFrame(
        rows, "doc_id bigint, token_ids array<int>"
    ).coalesce(2)
    assert collect_sorted_values(
        decode(encoded, vocabulary), "doc_id", "decoded"
    ) == list(enumerate(texts))


@pytest.mark.parametrize(
    ("row_no", "to_come"), [([0, 0, 0], [2, 0, 1]), ([0, 1, 0], [2, 1, 0])]
)
def test_out_of_order_chunks_raise(row_no, to_come):
    chunks = {
        "row": [1, None, None],
        "decoded": [b"a"] * 3,
        "row_no": row_no,
        "to_come": to_come,
    }
    with pytest.raises(RuntimeError, match="reordered"):
        list(byte_pairs._concatenate_batches([pa.record_batch(chunks)]))


def test_merges_lowest_rank_first_and_leftmost_on_tie():
    ranks = BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259}
    assert merge_pairs(b"abc", ranks) == [97, 256]
    assert merge_pairs(b"aaa", ranks) == [258, 97]
    assert merge_pairs(b"a" * 7, ranks) == [259, 258, 97]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_and_null_inputs(spark, rows):
    vocabulary = Vocabulary(BYTE_RANKS)
    encoded = encode(documents(spark, rows), vocabulary)
    decoded = decode(encoded.withColumn("ids", encoded["token_ids"]), vocabulary)
    assert collect_sorted_values(decoded, *decoded.columns) == [
        (doc_id, [], b"") for doc_id, _ in rows
    ]


def test_null_ids_decode_to_empty_and_missing_tokens_raise(spark):
    def decode_ids(ids: list[int] | None) -> bytes:
        encoded = spark.createDataFrame(
            [(1, ids)], "doc_id bigint, token_ids array<bigint>"
        )
        return decode(encoded.coalesce(1), Vocabulary(BYTE_RANKS)).first().decoded

    assert (decode_ids(None), decode_ids([195])) == (b"", b"\xc3")
    with pytest.raises(PySparkException, match="no token with the id 256"):
        decode_ids([1, 256])
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
