"""Test the token-counting transducer against the `tokenizers` library and a naive BPE reference."""

import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows
from transitloom.llm import queries
from transitloom.llm.state_maps import TransitionTable, build_state_maps
from transitloom.llm.token_counts import count_tokens
from transitloom.llm.token_machine import TokenMachine, read_tokenizer

TEXT_FRAGMENTS = [
    *"'srelvtdmS1!x=é漢😀",
    " ",
    "  ",
    "\n",
    "\xa0",
    "the",
    "<|endoftext|>",
    "<|end",
    "<",
]
# In these texts, a chunk's start state can't be inferred from the bytes just before it.
REPETITIVE_TEXTS = [
    "abc" + "x" * 20_000,
    "=" * 5001,
    "q" + "ab" * 9000,
    "\n" * 3001 + "a",
    "7" + "0" * 7000,
]


@pytest.fixture(scope="module")
def path() -> str:
    return queries.tokenizer_file(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    encode = Tokenizer.from_file(path).encode_batch
    return lambda texts: list(map(len, encode(texts, add_special_tokens=False)))


@pytest.fixture(scope="module")
def table(path) -> TransitionTable:
    return TransitionTable(TokenMachine(*read_tokenizer(path)), 100_000)


def count_tokens_sequentially(
    table: TransitionTable, texts: list[str], chunk_bytes: int
) -> list[int]:
    """Count the tokens in each text by applying its per-chunk state maps in order."""
    counts = []
    for state_maps in build_state_maps(
        table, [text.encode() for text in texts], chunk_bytes
    ):
        state, total = TokenMachine.start, 0
        for state_map in state_maps:
            state, n_tokens = state_map[state]
            total += n_tokens
        counts.append(total)
    return counts


@settings(database=None, deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_counts_match_library_regardless_of_chunk_boundaries(
    table, library, fragment_lists
):
    texts = ["".join(fragments) for fragments in fragment_lists]
    assert (
        count_tokens_sequentially(table, texts, 4)
        == count_tokens_sequentially(table, texts, 7)
        == library(texts)
    )


def test_counts_match_library_on_unicode_letters_numbers_and_whitespace(table, library):
    code_points = [
        *range(0x300),
        *range(0x2000, 0x2070),
        *range(0xE000, 0x20000, 37),
        0x1C89,
        0x10D40,
    ]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}'t  {chr(code_point)}1"
        for code_point in code_points
    ]
    assert count_tokens_sequentially(table, texts, 32) == library(texts)


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))

    def reference_token_count(word: str) -> int:
        parts = "".join(f"({letter})" for letter in word).encode()
        for left, right in merges:
            parts = parts.replace(
                b"(%s)(%s)" % (left, right), b"(%s%s)" % (left, right)
            )
        return parts.count(b"(")

    words = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(200)]
    small_table = TransitionTable(TokenMachine(merges, []), max_states=10)
    assert count_tokens_sequentially(small_table, words, 8) == list(
        map(reference_token_count, words)
    )


def test_only_long_runs_need_multiple_state_map_entries(table):
    def get_state_map_sizes(text: str) -> set[int]:
        return set(map(len, build_state_maps(table, [text.encode()], 512)[0]))

    assert get_state_map_sizes(generate_text(5000)) == {1}
    assert 1 < max(get_state_map_sizes(REPETITIVE_TEXTS[0])) <= 8


@pytest.mark.parametrize("chunk_bytes", [61, 512])
def test_edge_cases_and_repetitive_texts(spark, path, library, chunk_bytes):
    rows = [*EDGE_CASE_ROWS, *enumerate([*REPETITIVE_TEXTS, "a <|endoftext|> b"], 100)]
    texts = [text or "" for _, text in rows]
    actual = collect_rows(count_tokens(documents(spark, rows), path, chunk_bytes))
    for row in actual:
        running_totals = row.pop("running_tokens")
        assert (
            running_totals == sorted(running_totals)
            and len(running_totals) == row["n_bytes"] // chunk_bytes + 1
        )
    expected = [
        {"doc_id": doc_id, "n_bytes": len(text.encode()), "n_tokens": n_tokens}
        for (doc_id, _), text, n_tokens in zip(rows, texts, library(texts))
    ]
    assert_same_rows(actual, expected)


def test_empty_input(spark, path):
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_rejects_unsupported_tokenizers(path, tmp_path):
    with pytest.raises(ValueError, match="not a plain"):
        read_tokenizer(queries.tokenizer_file("word_bpe_49k.json"))
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    tokenizer["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer))
    with pytest.raises(ValueError, match="two earlier ones"):
        read_tokenizer(str(tmp_path / "reversed.json"))


def test_query_matches_library(spark, sample_dir, library):
    docs = read_rows(sample_dir, "documents")
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": n_tokens,
        }
        | {"over_limit": n_tokens > 512}
        for doc, n_tokens in zip(docs, library([doc["text"] for doc in docs]))
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, sample_dir)), expected)
