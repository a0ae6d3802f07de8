"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of `dot(weights, features)` for each item labelled 1 and
`transitions[a, b]` for each transition from label a to label b.
"""

from collections.abc import Sequence

import numpy as np

from transitloom.llm.training import Parameters, minimise, sigmoid

UNKNOWN = -1

_KNOWN_LABEL_SCORE = 1e4


def viterbi(
    scores: Sequence[float], transitions: Sequence[Sequence[float]]
) -> list[bool]:
    """Decode the best label sequence, given each item's score for label 1. Ties go to 1."""
    if not scores:
        return []
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score in scores[1:]:
        backpointers.append(
            (
                best_1 + trans_10 >= best_0 + trans_00,
                best_1 + trans_11 >= best_0 + trans_01,
            )
        )
        best_0, best_1 = (
            max(best_0 + trans_00, best_1 + trans_10),
            max(best_0 + trans_01, best_1 + trans_11) + score,
        )
    labels = [best_1 >= best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def _normalized_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product.sum(axis=(0, 1))


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative products of 2x2 matrices, up to scale, in log n pairwise scan steps."""
    products = matrices.copy()
    if (count := matrices.shape[2]) > 1:
        paired = _prefix_products(
            _normalized_product(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 1::2] = paired
        products[..., 2::2] = _normalized_product(
            paired[..., : (count - 1) // 2], matrices[..., 2::2]
        )
    return products


def forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1 and the expected transition counts.

    Runs the forward-backward algorithm on a concatenation of complete sequences of any length.
    `has_previous` is false for the first item of each sequence.
    """
    emission_probs = sigmoid(scores)
    potentials = np.exp(transitions[:, :, None] * has_previous) * np.stack(
        [1 - emission_probs, emission_probs]
    )
    boundary = np.ones((2, 1))
    alpha = np.hstack([boundary, _prefix_products(potentials)[0]])[:, :-1]
    reverse_products = _prefix_products(potentials.swapaxes(0, 1)[..., ::-1])
    beta = np.hstack([reverse_products.sum(axis=0)[:, ::-1], boundary])[:, 1:]
    pair_marginals = alpha[:, None] * potentials * beta
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    return pair_marginals[:, 1].sum(axis=0), (pair_marginals * has_previous).sum(axis=2)


def fit(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    prior: Parameters,
    steps: int = 200,
) -> Parameters:
    """Fit maximum a posteriori parameters to (features, labels) sequences with a Gaussian prior.

    `UNKNOWN` labels are marginalized out of the likelihood. If no labels are known, the result is
    the prior.
    """
    features = np.vstack(
        [np.zeros((0, len(prior["weights"]))), *(seq[0] for seq in sequences)]
    )
    targets = np.concatenate([[], *(labels for _, labels in sequences)])
    has_previous = np.array(
        [i > 0 for _, labels in sequences for i in range(len(labels))], bool
    )
    clamp_scores = np.where(
        targets == UNKNOWN, 0, _KNOWN_LABEL_SCORE * (2 * targets - 1)
    )

    def compute_gradient(model: Parameters) -> Parameters:
        scores = features @ model["weights"]
        model_probs, model_counts = forward_backward(
            scores, has_previous, model["transitions"]
        )
        clamped_probs, clamped_counts = forward_backward(
            scores + clamp_scores, has_previous, model["transitions"]
        )
        grads = {
            "weights": (model_probs - clamped_probs) @ features,
            "transitions": model_counts - clamped_counts,
        }
        return {name: grad + model[name] - prior[name] for name, grad in grads.items()}

    return minimise(compute_gradient, prior, steps, rate=0.2)
