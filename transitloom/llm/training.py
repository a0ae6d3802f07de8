"""Shared training utilities for small models: bounded sampling and gradient descent."""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

Parameters = dict[str, np.ndarray]


def sample_texts(docs: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to `max_rows` rows with distinct, non-empty texts totalling at most `max_bytes`.

    Rows are sampled by text hash, so the result is independent of IDs, row order and partitioning,
    and duplicated texts are no more likely to be selected. The hash is added as the `draw` column.
    Only hashes and sizes are collected to the driver.
    """
    size = octet_length("text")
    hashed_docs = docs.filter(size.between(1, max_bytes)).withColumn(
        "draw", xxhash64("text")
    )
    candidates = (
        hashed_docs.select("draw", size)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    running_bytes = accumulate(length for _, length in candidates)
    sample_hashes = [
        row.draw for row, total in zip(candidates, running_bytes) if total <= max_bytes
    ]
    is_sampled = col("draw") <= sample_hashes[-1] if sample_hashes else lit(False)
    return hashed_docs.filter(is_sampled).dropDuplicates(["draw"])


def minimise(
    grad_fn: Callable[[Parameters], Parameters],
    initial_params: Parameters,
    steps: int,
    rate: float,
) -> Parameters:
    """Minimise a loss with Adam (Kingma and Ba, 2015) and linear learning rate decay towards 0."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps) / (1 - 0.9**step)
        for name, grad in grad_fn(params).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            grad_rms = np.sqrt(second_moments[name] / (1 - 0.99**step))
            params[name] -= step_size * first_moments[name] / (grad_rms + 1e-8)
    return params


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
