"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, a label model estimates their accuracies, and its
posterior labels train a linear scorer over hashed features. The scorer also covers documents on
which all labellers abstain, and is cheaper to run than the labellers.
"""

import string
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    log1p,
    when,
    xxhash64,
)

from transitloom.execution import with_columns_computed_once
from transitloom.llm.expressions import count_matches, null_to_empty, share
from transitloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from transitloom.llm.training import Parameters, minimise, sample_texts, sigmoid
from transitloom.llm.word_counts import word_counts

Labeller = Callable[[Column], Column]

# Each labeller takes the signals struct and returns null to abstain. The overlap is intentional:
# the label model learns only from agreement between labellers.
LABELLERS: Mapping[str, Labeller] = {
    "too_short": lambda s: when(s["words"] < 10, BAD),
    "symbols": lambda s: when(s["symbols_per_word"] > 0.2, BAD),
    "few_letters": lambda s: when(s["letter_share"] < 0.8, BAD),
    "letterless_words": lambda s: when(s["letterless_share"] > 0.3, BAD),
    "shouting": lambda s: when(s["capital_share"] > 0.4, BAD),
    "repeated_phrases": lambda s: when(s["repeat_share"] > 0.6, BAD),
    "few_distinct_words": lambda s: when(s["variety"] < 0.7, BAD),
    "dominant_word": lambda s: when(s["top_word_share"] > 0.25, BAD),
    "no_function_words": lambda s: when(s["short_word_share"] < 0.03, BAD),
    "plain_and_varied": lambda s: when(
        (s["symbols_per_word"] < 0.05) & (s["variety"] > 0.8), GOOD
    ),
    "function_words": lambda s: when(
        s["short_word_share"].between(0.2, 0.6) & (s["repeat_share"] < 0.5), GOOD
    ),
    "sentences": lambda s: when(
        s["sentences_per_word"].between(0.02, 0.3) & (s["variety"] > 0.8), GOOD
    ),
}

DIMENSIONS = 1 << 18

_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_FEATURES_TYPE = pa.struct(
    [("cells", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)


@dataclass(frozen=True)
class QualityModel:
    """A trained scorer and the label model that produced its training labels."""

    labels: LabelModel
    scorer: Parameters


def with_votes(
    docs: DataFrame, labellers: Mapping[str, Labeller] = LABELLERS
) -> DataFrame:
    """Return each row's `text` and the labellers' `votes`, computed over the full text."""
    text = null_to_empty("text")
    counts_df = with_columns_computed_once(
        docs.select("text"), {"counts": word_counts(text)}
    )
    n_words = col("counts.n_words")
    n_chars = col("counts.word_chars")
    signals = {
        "words": n_words,
        "symbols_per_word": share(count_matches(text, r"[\p{S}#*%&@!\\_{}•]"), n_words),
        "letter_share": 1 - share(count_matches(text, r"[^a-z\s\p{L}\p{M}]"), n_chars),
        "letterless_share": share(count_matches(text, r" [^\s\p{L}]++(?!\S)"), n_words),
        "capital_share": share(count_matches(text, r"\p{Lu}"), n_chars),
        "repeat_share": share(col("counts.n_repeat_words"), n_words),
        "variety": share(log1p("counts.n_distinct_words"), log1p(n_words)),
        "top_word_share": share(col("counts.n_top_word"), n_words),
        "short_word_share": share(count_matches(text, r" \p{Ll}{1,3}+(?= )"), n_words),
        "sentences_per_word": share(
            count_matches(text, r"[.?!]\s\p{Lu}\p{Ll}"), n_words
        ),
    }
    struct = F.struct(*(value.alias(name) for name, value in signals.items()))
    votes = [
        coalesce(labeller(col("signals")), lit(ABSTAIN))
        for labeller in labellers.values()
    ]
    return with_columns_computed_once(counts_df, {"signals": struct}).select(
        "text", array(votes).alias("votes")
    )


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature vector as indices and values, `sqrt(count / word count)`.

    Each word contributes three features: the word itself, its shape (such as `Aaa,`), and the
    log-bucketed distance to the previous occurrence of the same bigram.
    """
    words = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    shapes = np.fromiter(
        map(zlib.crc32, text.translate(_WORD_SHAPE_TABLE).split()), np.int64
    )
    bigrams = words[:-1] << 32 | words[1:]
    order = np.argsort(bigrams, kind="stable")
    distances = np.diff(order) * (np.diff(bigrams[order]) == 0)
    _, distance_bins = np.frexp(distances)
    indices, counts = np.unique(
        np.r_[words, ~shapes, distance_bins] % DIMENSIONS, return_counts=True
    )
    return indices.astype(np.int32), np.sqrt(counts / max(len(words), 1)).astype(
        np.float32
    )


def _fit_scorer(
    features: pa.StructArray, targets: np.ndarray, steps: int
) -> Parameters:
    """Fit a logistic regression on soft labels, with a small L2 penalty on the weights."""
    indices, values = (
        features.field(name).flatten().to_numpy() for name in _FEATURES_TYPE.names
    )
    rows = features.field("cells").value_parent_indices().to_numpy()
    indices = indices.astype(np.intp)

    def gradient(params: Parameters) -> Parameters:
        dot_products = np.bincount(
            rows, params["weights"][indices] * values, len(targets)
        )
        errors = sigmoid(dot_products + params["bias"]) - targets
        weight_grad = np.bincount(indices, errors[rows] * values, DIMENSIONS)
        return {
            "weights": weight_grad + 0.3 * params["weights"],
            "bias": errors.sum(keepdims=True),
        }

    return minimise(
        gradient, {"weights": np.zeros(DIMENSIONS), "bias": np.zeros(1)}, steps, 0.3
    )


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    sample_docs: int = 5_000,
    sample_bytes: int = 16 << 20,
    steps: int = 100,
) -> QualityModel:
    """Estimate labeller accuracies on all rows, then train the scorer on the posterior labels.

    The scorer's training sample is limited to `sample_docs` distinct texts and `sample_bytes`.
    """

    @arrow_udf("cells array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashed_features(text.as_py()) for text in texts], _FEATURES_TYPE
        )

    label_model = fit_label_model(with_votes(docs, labellers), len(labellers))
    votes_df = with_votes(
        sample_texts(docs.select("text"), sample_docs, sample_bytes), labellers
    )
    features_df = votes_df.select(
        xxhash64("text").alias("order"),
        "votes",
        extract_features(col("text").cast("binary")).alias("features"),
    )
    sample = features_df.toArrow().sort_by("order")
    votes = np.array(sample["votes"].to_pylist()).reshape(-1, len(labellers))
    scorer = _fit_scorer(
        sample["features"].combine_chunks(), label_model.posterior(votes), steps
    )
    return QualityModel(label_model, scorer)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], and `kept` flag (`score >= threshold`).

    Scores the full text without a shuffle. Null or blank text scores 0. A model fit on an empty
    corpus gives every other text 0.5.
    """
    weights = model.scorer["weights"].astype(np.float32)
    bias = model.scorer["bias"].item()

    def predict_proba(text: bytes) -> float:
        indices, values = hashed_features(text)
        return (
            float(sigmoid(bias + np.sum(weights[indices] * values)))
            if len(indices)
            else 0.0
        )

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array([predict_proba(text.as_py()) for text in texts], pa.float64())

    rounded_score = F.round(score_texts(null_to_empty("text").cast("binary")), 4)
    scored_df = docs.select("doc_id", rounded_score.alias("score"))
    return scored_df.withColumn("kept", col("score") >= threshold)
