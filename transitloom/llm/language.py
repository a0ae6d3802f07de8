"""Language identification with a byte-level bidirectional recurrent network.

Each task concatenates its texts and processes hundreds of segments in parallel. Hidden state is
propagated across segment boundaries in both directions, so splitting does not affect the result.
The network classifies every byte position, and the probabilities are mean-pooled per document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from transitloom.execution import with_columns_computed_once, materialize
from transitloom.llm import gru
from transitloom.llm.expressions import to_java_pattern, let, null_to_empty
from transitloom.llm.portions import batch_by_bytes
from transitloom.llm.training import Parameters

UNDETERMINED = "und"
WINDOW_BYTES = 64

_BREAK = bytes([gru.BREAK])
_PADDING = bytes([gru.PADDING])
_BYTES_PER_BATCH = 32 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The languages in label order, and the trained network (None if there are no languages)."""

    languages: list[str]
    network: Parameters | None


def _has_letter(text: Column | str) -> Column:
    return null_to_empty(text).rlike(to_java_pattern(r"\p{L}"))


def _sample_training_windows(labelled_df: DataFrame, max_windows: int) -> pa.Table:
    """Sample distinct byte windows from all parts of all texts, roughly balanced by language.

    Each window's sampling key is uniform between 0 and the window count of its language, so any
    cutoff selects about the same number of windows per language.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter("text")
    )
    window_count = F.sum(ceil(octet_length("text") / WINDOW_BYTES)).alias("total")
    counts_df = materialize(valid_df.groupBy("lang").agg(window_count))

    def split_into_windows(text_bytes: Column) -> Column:
        starts = sequence(lit(1), length(text_bytes), lit(WINDOW_BYTES))
        return transform(
            starts, lambda start: substr(text_bytes, start, lit(WINDOW_BYTES))
        )

    windows = explode(let(col("text").cast("binary"), split_into_windows))
    windows_df = valid_df.join(counts_df, "lang").select(
        "lang", "total", windows.alias("window")
    )
    keyed_df = windows_df.select(
        pmod(xxhash64("window"), col("total")).alias("draw"), "lang", "window"
    )
    candidates_df = (
        keyed_df.filter(col("draw") < max_windows).distinct().orderBy(*keyed_df.columns)
    )
    return candidates_df.limit(max_windows).toArrow()


def _as_windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a padded matrix of byte windows, and the window count of each text."""
    counts = [-(-len(text) // width) for text in texts]
    padded = b"".join(text.ljust(n * width, _PADDING) for text, n in zip(texts, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, width), np.array(counts)


def fit_language_model(
    labelled_df: DataFrame,
    hidden_units: int = 8,
    steps: int = 300,
    max_windows: int = 30_000,
) -> LanguageModel:
    """Train on the `text` and `lang` columns, using a sample of at most `max_windows` windows.

    Rows with a null language or no letters are skipped. The sample, and therefore the model,
    depends only on the texts and their languages. Raise `hidden_units` and `steps` when training
    on many languages.
    """
    sample = _sample_training_windows(labelled_df, max_windows)
    if not len(sample):
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _as_windows(sample["window"].to_pylist(), WINDOW_BYTES)
    return LanguageModel(
        languages.tolist(), gru.train(windows, labels, hidden_units, steps)
    )


def _pool_probabilities(
    network: Parameters, texts: pa.Array, window_bytes: int
) -> np.ndarray:
    windows, counts = _as_windows(
        [text + _BREAK for text in texts.to_pylist()], window_bytes
    )
    starts = np.cumsum(counts) - counts
    sums = np.add.reduceat(
        gru.sum_window_probabilities(network, windows), starts, dtype=np.float64
    )
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, most likely language `lang_pred` and its probability `score`.

    Predictions use the full text and no other column. Ties go to the language that sorts first.
    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. `window_bytes` only controls array shapes and does not affect the result.
    """
    if model.network is None:
        return docs_df.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )

    @arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        batches = batch_by_bytes(texts, _BYTES_PER_BATCH)
        rows = [
            row
            for batch in batches
            for row in _pool_probabilities(model.network, batch, window_bytes)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    probs = col("odds")
    has_letter = _has_letter("text")
    scored_df = with_columns_computed_once(
        docs_df.select("doc_id", "text"),
        {"odds": predict_probabilities(null_to_empty("text").cast("binary"))},
    )
    predicted_lang = lit(model.languages)[array_position(probs, array_max(probs)) - 1]
    return scored_df.select(
        "doc_id",
        when(has_letter, predicted_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter, F.round(array_max(probs), 4)).otherwise(0.0).alias("score"),
    )
