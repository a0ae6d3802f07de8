"""Test the label model on simulated votes and the classifier on held-out labels."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, index_by_id, documents, generate_text
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows
from transitloom.llm import quality_classifier, queries
from transitloom.llm.label_model import fit_label_model
from transitloom.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from transitloom.llm.training import sample_texts


def test_label_model_recovers_accuracies_from_votes(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = np.where(rng.random((20_000, 1)) < 0.8, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(1) >= 0) == is_good
    )


def test_label_model_matches_row_wise_em_reference(spark):
    votes = np.random.default_rng(1).choice([-1, 0, 1, 1], (60, 3)).tolist()
    good_share, accuracies = 0.5, [0.75] * 3

    def joint_probability(row: list[int], label: int) -> float:
        likelihoods = [
            a if vote == label else 1 - a for vote, a in zip(row, accuracies) if vote
        ]
        return math.prod(likelihoods) * (good_share if label > 0 else 1 - good_share)

    for _ in range(7):
        posteriors = [
            joint_probability(row, 1)
            / (joint_probability(row, 1) + joint_probability(row, -1))
            for row in votes
        ]
        correct_probs = [
            [p if v > 0 else 1 - p for p, v in zip(posteriors, column) if v]
            for column in zip(*votes)
        ]
        good_share = (sum(posteriors) + 1) / (len(posteriors) + 2)
        accuracies = [(sum(probs) + 3) / (len(probs) + 4) for probs in correct_probs]
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes})), 3, max_steps=7
    )
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [good_share, *accuracies]
    )


def test_scores_match_reference_on_word_shape_and_repetition_features(spark):
    weights = np.random.default_rng(2).normal(size=quality_classifier.DIMENSIONS)

    def reference_score(text: bytes) -> float:
        words, last_seen = text.lower().split(), {}
        features = [zlib.crc32(word) for word in words]
        features += [
            ~zlib.crc32(word)
            for word in text.translate(quality_classifier._WORD_SHAPE_TABLE).split()
        ]
        for i, bigram in enumerate(pairwise(words)):
            features += [(i - last_seen.get(bigram, i)).bit_length()] * (i > 0)
            last_seen[bigram] = i
        counts = Counter(feature % len(weights) for feature in features)
        weighted_sum = sum(
            weights[bucket] * math.sqrt(n / len(words)) for bucket, n in counts.items()
        )
        return 1 / (1 + math.exp(-0.25 - weighted_sum))

    texts = [
        "One",
        "a b a b a b C!",
        generate_text(300, 1),
        "\n".join([generate_text(9, 2)] * 5),
    ]
    model = QualityModel(None, {"weights": weights, "bias": np.array([0.25])})
    actual = index_by_id(
        collect_rows(score_quality(documents(spark, list(enumerate(texts))), model)),
        "score",
    )
    expected = {
        doc_id: reference_score(text.encode()) for doc_id, text in enumerate(texts)
    }
    assert actual == pytest.approx(expected, abs=1e-4)


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    kept_by_id = index_by_id(
        collect_rows(queries.quality_scores(spark, sample_dir)), "kept"
    )
    assert len(kept_by_id) == len(read_rows(sample_dir, "documents"))
    labels = index_by_id(read_rows(sample_dir, "labels"), "quality")
    for quality in (0, 1):
        predictions = [
            kept_by_id[doc_id] for doc_id in labels if labels[doc_id] == quality
        ]
        assert np.mean(np.equal(predictions, quality)) > 0.95


def test_model_scores_unseen_documents_and_edge_cases(spark):
    # Corrupt generated prose to produce synthetic low-quality text.
    def generate_low_quality_text(seed: int) -> str:
        words = generate_text(80, seed).split()
        variants = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:4] * 20)),
        ]
        return variants[seed % 3]

    train_rows = list(
        enumerate(
            [
                *(generate_text(80, seed) for seed in range(150)),
                *map(generate_low_quality_text, range(45)),
            ]
        )
    )
    model = fit_quality_model(documents(spark, [*train_rows, *EDGE_CASE_ROWS]))
    unseen_rows = [
        (
            100 + n,
            (
                generate_text(200, 900 + n)
                if n < 3
                else generate_low_quality_text(900 + n)
            ),
        )
        for n in range(6)
    ]
    scored = collect_rows(
        score_quality(documents(spark, [*unseen_rows, *EDGE_CASE_ROWS]), model)
    )
    assert [index_by_id(scored, "kept")[doc_id] for doc_id, _ in unseen_rows] == [
        True
    ] * 3 + [False] * 3
    assert len(scored) == len(unseen_rows) + len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert [index_by_id(scored, "score")[doc_id] for doc_id in range(3)] == [0, 0, 0]


def test_model_fit_on_empty_input_returns_neutral_score(spark):
    model = fit_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), model).isEmpty()
    assert score_quality(documents(spark, [(1, "words")]), model).first() == (
        1,
        0.5,
        True,
    )


def test_sample_respects_row_and_size_limits_and_ignores_duplicates(spark):
    texts = [f"text {n:05}" for n in range(100)]
    docs_df = documents(
        spark, list(enumerate([*texts, None, "", "x" * 999])), clashing=False
    )
    duplicated_df = documents(spark, list(enumerate(texts[::-1] * 3)), clashing=False)
    sample = collect_rows(sample_texts(docs_df, 20, 500).select("text"))
    assert (len(sample), sample_texts(docs_df, 20, 75).count()) == (20, 7)
    assert_same_rows(
        collect_rows(sample_texts(duplicated_df, 20, 500).select("text")), sample
    )
