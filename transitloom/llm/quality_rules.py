"""Quality rules: count-based filters for short or repetitive texts, and line classification.

A conditional random field (CRF) labels each line as content or boilerplate, using neighbouring
lines to resolve ambiguous ones. A document is kept if enough of its characters are content.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    log1p,
    posexplode,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from transitloom.execution import with_columns_computed_once
from transitloom.llm import chain_crf
from transitloom.llm.expressions import count_matches, let, null_to_empty, share
from transitloom.llm.training import Parameters, sample_texts
from transitloom.llm.word_counts import word_counts, non_blank_lines

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Line feature weights before training. Positive values favour the content label.
_PRIOR_WEIGHTS = {
    "bias": -1.5,
    "length": 4.0,
    "sentence_end": 1.5,
    "symbols": -10.0,
    "capitals": -6.0,
    "digits": -6.0,
    "repetition": -12.0,
    "notice": -5.0,
}
_PRIOR_TRANSITIONS = [[0.5, -0.5], [-0.5, 0.5]]

# Legal notice and site boilerplate phrases; only applied to lines too short to be paragraphs.
_NOTICE_PATTERN = (
    r"(?iu)©|\b(?:all rights reserved|licensed under|released under|privacy policy|terms of use"
    r"|terms of service|uses? cookies|sign in|log in|subscribe|click here|read more|share this"
    r"|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados)\b"
)
_NOTICE_CHARS = 160
_SYMBOL_PATTERN = r"[\p{S}#*%&@!\\/_{}\[\]•·]"
_SENTENCE_END_PATTERN = r"[.!?…。！？।؟][\p{Pf}\p{Pe}\"']*\s*$"
_PARAGRAPH_CHARS = 200


def line_features(line: Column) -> Column:
    """Return a struct with the line's length (`chars`) and its features, each in [0, 1]."""

    def build_features(n_chars: Column, words: Column) -> Column:
        # The log type-token ratio is nearly independent of length for ordinary prose.
        lexical_diversity = log1p(size(array_distinct(words))) / log1p(size(words))
        values = {
            "bias": lit(1),
            "length": log1p(n_chars) / np.log1p(_PARAGRAPH_CHARS).item(),
            "sentence_end": right(line, lit(8)).rlike(_SENTENCE_END_PATTERN),
            "symbols": 5 * count_matches(line, _SYMBOL_PATTERN) / n_chars,
            "capitals": count_matches(line, r"\p{Lu}") / n_chars,
            "digits": count_matches(line, "[0-9]") / n_chars,
            "repetition": 1 - lexical_diversity,
            "notice": (n_chars <= _NOTICE_CHARS) & line.rlike(_NOTICE_PATTERN),
        }
        capped = [
            least(v.cast("double"), lit(1.0)).alias(name) for name, v in values.items()
        ]
        return struct(n_chars.alias("chars"), *capped)

    tokens = array_remove(split(line, " "), "")
    return let(
        length(line),
        lambda n_chars: let(tokens, lambda words: build_features(n_chars, words)),
    )


def obvious_label(line: Column) -> Column:
    """Label a line from its features: true for content, false for boilerplate, null if unclear."""
    noise = greatest(
        line["symbols"], line["capitals"], line["digits"], line["repetition"]
    )
    is_sentence = line["sentence_end"] > 0
    is_fragment = (line["chars"] < 25) & ~is_sentence
    is_prose = (line["chars"] >= 100) | (is_sentence & (line["chars"] >= 25))
    boilerplate_case = when((noise >= 0.4) | (line["notice"] > 0) | is_fragment, False)
    return boilerplate_case.when((noise < 0.2) & is_prose, True)


def fit_line_model(
    docs: DataFrame,
    labeller: Callable[[Column], Column] = obvious_label,
    sample_docs: int = 2_000,
    sample_bytes: int = 8 << 20,
    sample_lines: int = 50_000,
) -> Parameters:
    """Train the CRF on at most `sample_docs` texts, `sample_bytes` and `sample_lines` lines.

    `labeller` labels only high-confidence lines. The CRF learns feature and transition weights
    from those and uses them to classify the rest. Returns the prior if there are no texts.
    """
    sample_df = sample_texts(docs.select("text"), sample_docs, sample_bytes)
    lines_df = sample_df.select(
        "draw", posexplode(non_blank_lines("text")).alias("place", "line")
    )
    features_df = with_columns_computed_once(
        lines_df, {"line": line_features(col("line"))}
    )
    label = coalesce(labeller(col("line")).cast("int"), lit(chain_crf.UNKNOWN))
    train_df = features_df.orderBy("draw", "place").limit(sample_lines)
    table = train_df.select("draw", "line.*", label.alias("label")).toArrow()

    features = np.column_stack([table[name].to_numpy() for name in _PRIOR_WEIGHTS])
    doc_starts = np.flatnonzero(np.diff(table["draw"].to_numpy())) + 1
    sequences = zip(
        np.split(features, doc_starts), np.split(table["label"].to_numpy(), doc_starts)
    )
    prior = {
        "weights": np.array(list(_PRIOR_WEIGHTS.values())),
        "transitions": np.array(_PRIOR_TRANSITIONS),
    }
    return chain_crf.fit(list(sequences), prior)


def line_scores(lines: Column, model: Parameters) -> Column:
    """Return the CRF emission scores for an array of non-blank lines. Higher favours content."""
    weights = dict(zip(_PRIOR_WEIGHTS, model["weights"].tolist()))

    def score_line(features: Column) -> Column:
        return reduce(
            add, (features[name] * weight for name, weight in weights.items())
        )

    return transform(lines, lambda line: let(line_features(line), score_line))


def content_labels(scores_col: str, model: Parameters) -> Column:
    """Viterbi-decode a column of line scores into the most likely labels (true for content)."""
    transitions = model["transitions"].tolist()

    @arrow_udf("array<boolean>")
    def viterbi(sequences: pa.Array) -> pa.Array:
        labels = [
            chain_crf.viterbi(sequence.as_py(), transitions) for sequence in sequences
        ]
        return pa.array(labels, pa.list_(pa.bool_()))

    return viterbi(scores_col)


def _evaluate_rules(
    docs: DataFrame, model: Parameters | None, min_content_share: float
) -> DataFrame:
    """Return each input row as a `row` struct, along with its counts and rule results."""
    model = model or fit_line_model(docs)
    text = null_to_empty("row.text")
    lines = col("lines")
    labels = col("is_content")
    lines_df = with_columns_computed_once(
        docs.select(struct("*").alias("row")), {"lines": non_blank_lines(text)}
    )
    scored_df = with_columns_computed_once(
        lines_df, {"scores": line_scores(lines, model)}
    )
    labelled_df = with_columns_computed_once(
        scored_df,
        {"words": word_counts(text), "is_content": content_labels("scores", model)},
    )

    def count_chars(line_array: Column) -> Column:
        return length(array_join(line_array, ""))

    content_lines = F.filter(lines, lambda line, i: labels[i])
    n_words = col("words.n_words")
    n_repeat_words = col("words.n_repeat_words")
    is_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    metrics_df = labelled_df.select(
        "row",
        n_words,
        "words.word_chars",
        count_matches(text, "[#*$%&|<>]").alias("n_symbols"),
        (size(lines) - size(array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        n_repeat_words,
        ((n_words < MIN_WORDS) | is_repetitive).alias("base_failed"),
        labels,
        share(count_chars(content_lines), count_chars(lines)).alias("content_share"),
    )
    passes_rules = ~col("base_failed") & (col("content_share") >= min_content_share)
    return metrics_df.withColumn("kept", passes_rules)


def apply_quality_rules(
    docs: DataFrame,
    model: Parameters | None = None,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Evaluate each row's full text without a shuffle. Fits a model on `docs` if none is given.

    Returns `doc_id` and the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    lines equal to an earlier one) and `n_repeat_words`. `base_failed` is true for fewer than
    `MIN_WORDS` words or more than `MAX_REPEAT_PERCENT` repeated words. `is_content` has a label per
    non-blank line, and `content_share` is the fraction of characters in content lines. A row is
    `kept` if it passes the count checks and reaches `min_content_share`. Null or blank text has
    all-zero metrics and is not kept. Duplicate rows get identical results.
    """
    results_df = _evaluate_rules(
        docs.select("doc_id", "text"), model, min_content_share
    )
    return results_df.select("row.doc_id", "*").drop("row")


def drop_low_quality(
    docs: DataFrame,
    model: Parameters | None = None,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with all input columns unchanged."""
    return (
        _evaluate_rules(docs, model, min_content_share).filter("kept").select("row.*")
    )
