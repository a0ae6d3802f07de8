"""Test bucket boundaries against exhaustive search, and check batch packing invariants."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.llm.test_byte_pairs import build_vocabulary_and_encoder
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from transitloom.llm import queries
from transitloom.llm.expressions import WORD_PATTERN, count_matches
from transitloom.llm.packing import optimal_boundaries, pack_batches, pack_token_ids


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(database=None, deadline=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11
    ),
    buckets=st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= buckets
    min_tokens = min(
        count_padded_tokens(histogram, [*inner, longest]) for inner in candidates
    )
    assert count_padded_tokens(histogram, boundaries) == min_tokens


def assert_valid_packing(
    sequences, rows, max_length: int, token_budget: int, tokenize
) -> None:
    expected = [
        (doc_id, start, min(max_length, length - start))
        for doc_id, text in rows
        for length in [len(tokenize(text or ""))]
        for start in range(0, max(length, 1), max_length)
    ]
    actual = [(seq["doc_id"], seq["first_token"], seq["n_tokens"]) for seq in sequences]
    assert Counter(actual) == Counter(expected)

    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for seq in sequences:
        batches[seq["batch_id"]].append(seq)
    assert not any(seq["n_tokens"] for seq in batches.pop(None, []))
    assert sorted(batches) == list(range(len(batches)))
    boundaries = {batch[0]["padded_length"] for batch in batches.values()}
    for batch in batches.values():
        [padded] = {seq["padded_length"] for seq in batch}
        assert sorted(seq["slot"] for seq in batch) == list(range(len(batch)))
        assert all(
            padded == min(b for b in boundaries if b >= seq["n_tokens"] > 0)
            for seq in batch
        )
        assert len(batch) * padded <= token_budget
        partial_batch_counts[padded] += (len(batch) + 1) * padded <= token_budget
    assert max(partial_batch_counts.values()) <= 1


def test_query_packs_all_tokens_with_low_padding_overhead(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    sequences = collect_rows(queries.length_bucketed_batches(spark, sample_dir))
    assert_valid_packing(
        sequences, rows, 2048, 65_536, build_vocabulary_and_encoder("byte_bpe_50k")[1]
    )
    padded, unpadded = (
        sum(s[name] or 0 for s in sequences) for name in ("padded_length", "n_tokens")
    )
    assert padded < 1.15 * unpadded


def test_edge_case_rows_and_bucket_spanning_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "word " * (7 if n % 2 else n % 40)) for n in range(400)),
    ]
    n_words = count_matches(col("text"), WORD_PATTERN)
    packed = [
        collect_rows(
            pack_batches(
                documents(sess, data), n_words, 64, token_budget=200, buckets=3
            )
        )
        for sess, data in [(session, rows), (spark, rows[::-1])]
    ]
    assert_valid_packing(packed[0], rows, 64, 200, lambda text: text.encode().split())
    assert_same_rows(*packed)


def test_accepts_any_length_column(spark):
    docs = spark.createDataFrame(
        [(1, [5, 6, 7]), (2, None)], "doc_id bigint, ids array<int>"
    )
    sequences = collect_rows(pack_batches(docs, size("ids")).orderBy("doc_id"))
    assert [(s["n_tokens"], s["batch_id"]) for s in sequences] == [(3, 0), (0, None)]


def test_preserves_token_ids_with_duplicate_or_null_doc_ids(spark):
    rows = [
        (1, [1, 2, 3, 4, 5]),
        (1, [6, 7]),
        (None, [8]),
        (None, [9]),
        (2, None),
        (3, []),
    ]
    encoded = spark.createDataFrame(
        rows, "doc_id bigint, token_ids array<int>"
    ).coalesce(2)
    packed = pack_token_ids(encoded, max_length=2, token_budget=4)
    assert collect_sorted_values(
        packed, "token_ids", "doc_id", "first_token", "padded_length"
    ) == [
        ([], 2, 0, None),
        ([], 3, 0, None),
        ([1, 2], 1, 0, 2),
        ([3, 4], 1, 2, 2),
        ([5], 1, 4, 1),
        ([6, 7], 1, 0, 2),
        ([8], None, 0, 1),
        ([9], None, 0, 1),
    ]
    positions = collect_sorted_values(packed.dropna(subset="slot"), "batch_id", "slot")
    assert positions == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0)]


def test_empty_input_and_insufficient_token_budget(spark):
    assert pack_batches(documents(spark, []), F.length("text")).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        pack_batches(
            documents(spark, []), F.length("text"), max_length=10, token_budget=9
        )
