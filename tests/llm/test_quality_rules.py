"""Check counts against plain Python, the CRF against brute force and predictions against labels."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, index_by_id, documents, generate_text
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows
from transitloom.llm import chain_crf, queries
from transitloom.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    fit_line_model,
)


def reference_counts(doc_id: int | None, text: str | None) -> dict:
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(byte in b"#*$%&|<>" for byte in text_bytes),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def assert_counts(actual: list[dict], rows: list[tuple]) -> None:
    expected = [reference_counts(*row) for row in rows]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_query_matches_reference_counts_and_held_out_labels(spark, sample_dir):
    actual = collect_rows(queries.quality_rule_results(spark, sample_dir))
    assert_counts(
        actual, list(index_by_id(read_rows(sample_dir, "documents"), "text").items())
    )
    kept_by_id = index_by_id([row for row in actual if not row["base_failed"]], "kept")
    labels = index_by_id(read_rows(sample_dir, "labels"), "quality")
    for quality in (0, 1):
        predictions = [
            kept_by_id[doc_id] for doc_id in kept_by_id if labels.get(doc_id) == quality
        ]
        assert np.mean(np.equal(predictions, quality)) > 0.97


def test_edge_cases_and_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(60)]
    word_lists = [
        unique_words[:n] + unique_words[:n_repeated]
        for n, n_repeated in [(49, 0), (50, 0), (45, 15), (44, 15)]
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, " ".join(words)) for n, words in enumerate(word_lists)),
    ]
    rows += [(200, "a a a a"), (201, "x\n\n \nx\nx\r\n \n<x>"), (202, "\t")]
    actual = collect_rows(apply_quality_rules(documents(spark, rows)))
    assert_counts(actual, rows)
    assert [index_by_id(actual, "base_failed")[100 + n] for n in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_ambiguous_line_is_labelled_like_adjacent_lines(spark):
    menu = "HOME | NEWS | SHOP | ABOUT"
    heading = "Part two"
    article = [generate_text(40, seed) for seed in range(3)]
    page = [
        menu,
        heading,
        menu,
        article[0],
        heading,
        *article[1:],
        "© 2024 All rights reserved.",
    ]
    links = "\n".join(" | ".join(generate_text(12, seed).split()) for seed in range(9))
    docs_df = documents(spark, [(1, "\n".join(page)), (2, f"{article[0]}\n{links}")])
    model = fit_line_model(documents(spark, []))
    labels = index_by_id(
        collect_rows(apply_quality_rules(docs_df, model)), "is_content"
    )
    assert labels[1] == [False, False, False, True, True, True, True, False]
    assert labels[2] == [True] + [False] * 9
    assert collect_rows(drop_low_quality(docs_df)) == collect_rows(
        docs_df.filter("doc_id = 1")
    )


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def score_label_sequence(labels, scores, transitions) -> float:
    transition_score = sum(transitions[int(a)][int(b)] for a, b in pairwise(labels))
    return transition_score + np.dot(labels, scores)


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_forward_backward_match_brute_force(length):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        label_sequences = np.array(list(product([0, 1], repeat=length)))
        weights = np.exp(
            [
                score_label_sequence(labels, scores, transitions)
                for labels in label_sequences
            ]
        )
        best_path = chain_crf.viterbi(scores.tolist(), transitions.tolist())
        assert best_path == label_sequences[weights.argmax()].tolist()

        # Concatenate three copies of the same chain.
        is_continuation = np.arange(3 * length) % length > 0
        marginals, counts = chain_crf.forward_backward(
            np.tile(scores, 3), is_continuation, transitions
        )
        zero_to_one_counts = (np.diff(label_sequences) == 1).sum(axis=1)
        assert marginals == pytest.approx(
            np.tile(weights @ label_sequences / weights.sum(), 3)
        )
        assert counts[0, 1] == pytest.approx(
            3 * weights @ zero_to_one_counts / weights.sum()
        )


def test_long_chain_counts_all_transitions_and_ties_resolve_to_content():
    scores = np.random.default_rng(0).normal(0, 30, 50_001)
    _, counts = chain_crf.forward_backward(scores, np.arange(50_001) > 0, np.eye(2))
    assert counts.sum() == pytest.approx(50_000)
    assert chain_crf.viterbi([0.0] * 3, [[0, 0], [0, 0]]) == [True] * 3


def test_kept_flag_matches_brute_force_decoding(spark):
    sample_lines = [
        "Home",
        "Some words without any end",
        "A sentence.",
        "x" * 300,
        "Another one. " * 3,
    ]
    rng = np.random.default_rng(1)
    padding_line = " ".join(f"w{n}" for n in range(300))
    pages = [
        [*rng.choice(sample_lines, 7), padding_line + "." * (n % 2)] for n in range(40)
    ]
    # Only the bias, line length and sentence-ending features have nonzero weights.
    weights = np.array([-3, 2.2, 2.4, 0, 0, 0, 0, 0])
    transitions = np.array([[0.6, 0], [-0.1, 0.9]])
    docs_df = documents(
        spark, [(n, "\n \n".join(lines)) for n, lines in enumerate(pages)]
    )
    actual = collect_rows(
        apply_quality_rules(docs_df, {"weights": weights, "transitions": transitions})
    )
    assert {row["kept"] for row in actual} == {True, False}
    for row in actual:
        lengths = np.array([len(line) for line in pages[row["doc_id"]]])
        ends_sentence = np.array(
            [line.strip().endswith(".") for line in pages[row["doc_id"]]]
        )
        scores = (
            -3
            + 2.2 * np.minimum(np.log1p(lengths) / np.log1p(200), 1)
            + 2.4 * ends_sentence
        )
        best_path = max(
            product([0, 1], repeat=8),
            key=lambda labels: score_label_sequence(labels, scores, transitions),
        )
        assert row["content_share"] == pytest.approx(
            lengths @ best_path / lengths.sum()
        )
        assert row["kept"] == (2 * lengths @ best_path >= lengths.sum())


def test_crf_learns_from_partially_labelled_chains():
    rng, chains = np.random.default_rng(0), []
    for _ in range(200):
        labels = np.cumsum(rng.random(20) < 0.1) % 2
        features = rng.normal(size=(20, 2)) + np.outer(2 * labels - 1, [1, 0])
        chains.append(
            (features, np.where(rng.random(20) < 0.5, chain_crf.UNKNOWN, labels))
        )
    model = chain_crf.fit(
        chains, {"weights": np.zeros(2), "transitions": np.zeros((2, 2))}
    )
    assert model["weights"] == pytest.approx([2, 0], abs=0.15)
    assert np.trace(model["transitions"]) - np.trace(model["transitions"][::-1]) > 3
