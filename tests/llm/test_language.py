"""Test the GRU language classifier's gradients and its accuracy on held-out documents."""

import zlib
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, isnull, lit, when

from tests.llm.corpus import EDGE_CASE_ROWS, index_by_id, documents, generate_text
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows
from transitloom.llm import gru, queries
from transitloom.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
LANGUAGES = {
    "ab": "kal mur tis".split(),
    "ba": "lak rum sit".split(),
    "ру": "да жи ло".split(),
}


def make_labelled_docs(spark, count: int):
    names = list(LANGUAGES)
    rows = [(n, generate_text(60, n, LANGUAGES[names[n % 3]])) for n in range(count)]
    return documents(spark, rows).withColumn("lang", lit(names)[col("doc_id") % 3])


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = {name: v.astype(float) for name, v in gru.init_network(3, 2, rng).items()}
    windows = np.array([[0, 1, 2, 1, 0], [2, 2, 1, gru.PADDING, gru.PADDING]], np.uint8)
    labels = np.array([1, 0])

    def compute_loss() -> float:
        probs = gru.predict_position_probabilities(network, windows)[:, labels, [0, 1]]
        return -np.log(probs[windows.T != gru.PADDING]).mean()

    for name, gradient in gru.compute_gradient(network, windows, labels).items():
        for index in np.ndindex(gradient[..., :3, :].shape):
            base_loss = compute_loss()
            network[name][index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(4, 2, np.random.default_rng(1))

    def predict(*window: int) -> np.ndarray:
        return gru.predict_position_probabilities(network, np.array([window], np.uint8))

    padded = predict(1, 2, 3, gru.PADDING, gru.PADDING)
    assert (
        padded[:3] == pytest.approx(predict(1, 2, 3), abs=1e-6) and not padded[3:].any()
    )
    assert predict(9, 2, 3)[1, 0] != predict(1, 2, 3)[1, 0] != predict(1, 2, 9)[1, 0]


def reference_probabilities(network: dict, text: bytes) -> np.ndarray:
    """Run the bidirectional GRU without windowing and average the probabilities over positions."""

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + np.abs(values))

    def compute_logits(direction: int, sequence: bytes) -> np.ndarray:
        state, logits = np.zeros(network["inputs"].shape[-1]), []
        for byte in sequence:
            x_proj = network["inputs"][:, direction, byte]
            h_proj = [state @ weights for weights in network["recurrent"][:, direction]]
            reset, update = (
                (1 + softsign(x_proj[gate] + h_proj[gate])) / 2 for gate in (0, 1)
            )
            state = update * state + (1 - update) * softsign(
                x_proj[2] + reset * h_proj[2]
            )
            logits.append(network["output"][direction] @ state)
        return np.array(logits)

    exp_logits = np.exp(
        compute_logits(0, text)
        + compute_logits(1, text[::-1])[::-1]
        + network["bias"].T
    )
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("window_bytes", [1, 7, 64])
def test_scores_match_reference_for_any_window_size(spark, window_bytes):
    network = gru.init_network(6, 3, np.random.default_rng(2))
    network["output"] *= 40
    texts = [
        "a",
        "é" * 32,
        "x" * 65,
        *(generate_text(40 * n, n, LANGUAGES["ру"]) for n in range(1, 4)),
    ]
    docs = documents(spark, [(-1, None), *enumerate(texts)]).coalesce(1)
    actual = collect_rows(
        identify_languages(docs, LanguageModel(list("xyz"), network), window_bytes)
    )
    for doc_id, text in enumerate(texts):
        expected = reference_probabilities(network, text.encode())
        assert index_by_id(actual, "lang_pred")[doc_id] == "xyz"[expected.argmax()]
        assert index_by_id(actual, "score")[doc_id] == pytest.approx(
            expected.max(), abs=1e-4
        )


def make_network_with_memory(update_gate_bias: float) -> dict:
    network = gru.init_network(6, 3, np.random.default_rng(3))
    network["inputs"][1, :, : gru.BREAK] = update_gate_bias
    network["output"] *= 40
    return network


def test_long_memory_state_carries_across_lanes_and_resets_at_breaks():
    network = make_network_with_memory(500)
    rng = np.random.default_rng(4)
    texts = [rng.integers(low, low + 3, 799, np.uint8).tobytes() for low in (10, 90)]
    byte_stream = np.frombuffer(
        b"".join(text + bytes([gru.BREAK]) for text in texts), np.uint8
    )
    sums = gru.sum_window_probabilities(network, byte_stream.reshape(-1, 2))
    for text, text_sums in zip(texts, np.split(sums, 2)):
        expected = reference_probabilities(network, text)
        assert text_sums.sum(axis=0) / len(text) == pytest.approx(expected, abs=1e-4)


def test_short_memory_network_scores_each_byte_once():
    windows = np.random.default_rng(5).integers(0, 128, (1200, 16), np.uint8)
    with mock.patch.object(gru, "_softmax", wraps=gru._softmax) as softmax_spy:
        sums = gru.sum_window_probabilities(make_network_with_memory(-3), windows)
    assert (
        sum(call.args[-1].size for call in softmax_spy.call_args_list) == windows.size
    )
    assert sums.sum(axis=1) == pytest.approx(16, abs=1e-4)


def test_tie_selects_first_language_and_recent_unicode_letters_are_recognized(spark):
    network = gru.init_network(2, 2, np.random.default_rng(0))
    uniform_model = LanguageModel(
        ["aa", "bb"], network | {"output": 0 * network["output"]}
    )
    actual = identify_languages(documents(spark, [(1, "\U0001e4d0")]), uniform_model)
    assert actual.first() == (1, "aa", 0.5)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = index_by_id(read_rows(sample_dir, "documents"), "lang")
    actual = collect_rows(queries.predicted_languages(spark, sample_dir))
    assert index_by_id(actual, "held_out") == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    held_out = [row for row in actual if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = make_labelled_docs(spark, 30)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = docs.union(docs.filter("doc_id = 1").withColumn("doc_id", lit(None)))
    held_out |= isnull("doc_id")
    relabelled = docs.withColumn("lang", when(held_out, "zz").otherwise(col("lang")))
    predictions = []
    for name, df in {"true": docs, "false": relabelled.repartition(2)}.items():
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        predictions.append(
            collect_rows(queries.predicted_languages(spark, f"{tmp_path}/{name}"))
        )
    assert_same_rows(*predictions)
    assert index_by_id(predictions[0], "held_out")[None]


def test_scores_full_texts_and_marks_texts_without_letters_undetermined(spark):
    unlabelled = documents(spark, EDGE_CASE_ROWS).withColumn(
        "lang", lit(None).cast("string")
    )
    model = fit_language_model(
        make_labelled_docs(spark, 60).union(unlabelled), steps=100
    )
    assert model.languages == list(LANGUAGES)

    mixed_text = generate_text(2000, 1, LANGUAGES["ab"]) + generate_text(
        5000, 2, LANGUAGES["ba"]
    )
    unseen_texts = [
        generate_text(30, 999, syllables) for syllables in LANGUAGES.values()
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*unseen_texts, mixed_text, "12 + 3 = 15 😀"], 100),
    ]
    actual = collect_rows(identify_languages(documents(spark, rows), model))
    predicted = index_by_id(actual, "lang_pred")
    scores = index_by_id(actual, "score")
    assert [predicted[n] for n in range(100, 104)] == [*LANGUAGES, "ba"]
    assert 0.55 < scores[103] < 0.8
    assert {(predicted[n], scores[n]) for n in (0, 1, 2, 104)} == {("und", 0)}
    assert len(actual) == len(rows) and all(0 <= row["score"] <= 1 for row in actual)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_labelled_docs(spark, 0))
    assert identify_languages(documents(spark, [(1, "words")]), model).first() == (
        1,
        "und",
        0,
    )
