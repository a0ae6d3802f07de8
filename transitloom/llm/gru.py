"""A bidirectional GRU that classifies every byte of a text (Cho et al., 2014).

    reset, update = (1 + softsign(inputs[byte] + state @ recurrent)) / 2
    candidate     = softsign(inputs[byte] + reset * (state @ recurrent))
    next state    = update * state + (1 - update) * candidate

Softsign, x / (1 + |x|), replaces tanh, which would dominate the runtime on a CPU. Both directions
and many windows are processed in one batch. Array axes are ordered as position, gate, direction,
window, unit. `PADDING` leaves the hidden state unchanged, and a `BREAK` between texts resets it.
A window starts from a zero state in training, and from its neighbours' final states at inference.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from transitloom.llm.training import Parameters, minimise

# These bytes never occur in valid UTF-8.
BREAK, PADDING = 0xFE, 0xFF

_RESET, _KEEP, _PROPOSAL = range(3)
_NUM_BYTE_VALUES = 256
_SATURATED = 1e20
# Hidden states lie in [-1, 1] and are considered equal if they differ only by rounding error.
_ROUNDING_TOLERANCE = 1e-6

# Tuning constants: these control batching and array sizes but do not affect results.
_WINDOWS_PER_LANE = 60
_WARMUP_WINDOWS = 6
_LANES_PER_BATCH = 512
_PROBABILITIES_PER_BATCH = 1 << 23


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


def init_network(units: int, num_labels: int, rng: np.random.Generator) -> Parameters:
    """Initialize a network with `units` hidden units per direction."""
    network = {
        "inputs": rng.normal(0, 0.5, (3, 2, _NUM_BYTE_VALUES, units)),
        "recurrent": rng.normal(0, units**-0.5, (3, 2, units, units)),
        "output": rng.normal(0, 0.1, (2, num_labels, units)),
        "bias": np.zeros((num_labels, 1)),
    }
    network["inputs"][_KEEP] += np.linspace(0, 3, units)
    network["inputs"][_KEEP, :, PADDING] = _SATURATED
    network["inputs"][:_PROPOSAL, :, BREAK] = -_SATURATED
    network["inputs"][_PROPOSAL, :, BREAK] = 0
    return {name: values.astype(np.float32) for name, values in network.items()}


def _input_indices(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Return the input embedding indices by step, direction and window."""
    return np.stack(
        [forward.T, backward.T[::-1].astype(np.int16) + _NUM_BYTE_VALUES], axis=1
    ).copy()


def _softsign_in_place(values: np.ndarray) -> None:
    divisor = np.abs(values)
    divisor += 1
    values /= divisor


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activation)) ** 2


def _zero_states(network: Parameters, windows: int) -> np.ndarray:
    return np.zeros((2, windows, network["inputs"].shape[-1]), network["inputs"].dtype)


def _run_steps(
    network: Parameters, input_indices: np.ndarray, state: np.ndarray
) -> Iterator[_Step]:
    embeddings = network["inputs"].reshape(3, 2 * _NUM_BYTE_VALUES, -1)
    state = np.ascontiguousarray(state)
    for indices in input_indices:
        preactivations = embeddings.take(indices, axis=1)
        hidden_proj = state @ network["recurrent"]
        gates = preactivations[:_PROPOSAL]
        candidate = preactivations[_PROPOSAL]
        gates += hidden_proj[:_PROPOSAL]
        _softsign_in_place(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
        _softsign_in_place(candidate)
        next_state = state - candidate
        next_state *= gates[_KEEP]
        next_state += candidate
        yield _Step(state, gates, hidden_proj[_PROPOSAL], candidate, next_state)
        state = next_state


def _softmax(
    network: Parameters, steps: Iterable[_Step], windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities by position, label and window, and the final hidden states."""
    scores = np.tile(network["bias"], (windows.shape[1], 1, len(windows)))
    for t, step in enumerate(steps):
        forward, backward = network["output"] @ step.after.swapaxes(1, 2)
        scores[t] += forward
        scores[-1 - t] += backward
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows.T < BREAK)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores, step.after


def predict_position_probabilities(
    network: Parameters, windows: np.ndarray
) -> np.ndarray:
    """Predict probabilities by position, label and window for rows of bytes. Padding gets 0."""
    steps = _run_steps(
        network, _input_indices(windows, windows), _zero_states(network, len(windows))
    )
    return _softmax(network, steps, windows)[0]


def _propagate_lane_states(left: np.ndarray) -> np.ndarray:
    """Derive each lane's initial states from its neighbours' final states, given in `left`."""
    initial_states = np.zeros_like(left)
    initial_states[0, 1:], initial_states[1, :-1] = left[0, :-1], left[1, 1:]
    return initial_states


def sum_window_probabilities(network: Parameters, windows: np.ndarray) -> np.ndarray:
    """Sum the label probabilities within each window, treating all windows as one sequence.

    Consecutive windows are grouped into lanes that are processed in parallel. The hidden state
    depends mostly on recent input, so each lane's final state is first estimated from its last few
    windows. A lane is recomputed whenever a neighbour's final state differs from the one it
    assumed. The result therefore never depends on an estimate, yet most bytes are processed once.
    """
    (num_windows, width), num_labels = windows.shape, len(network["bias"])
    padded = np.pad(
        windows, [(0, -num_windows % _WINDOWS_PER_LANE), (0, 0)], constant_values=BREAK
    )
    lanes = padded.reshape(-1, _WINDOWS_PER_LANE * width)
    warmup_length = _WARMUP_WINDOWS * width
    batch_size = np.clip(
        _PROBABILITIES_PER_BATCH // (num_labels * lanes.shape[1]), 1, _LANES_PER_BATCH
    )

    def split_into_batches(lane_indices: np.ndarray) -> list[np.ndarray]:
        return np.array_split(lane_indices, max(-(-len(lane_indices) // batch_size), 1))

    pending = np.arange(len(lanes))
    final_states = _zero_states(network, len(lanes))
    for batch in split_into_batches(pending):
        warmup_indices = _input_indices(
            lanes[batch, -warmup_length:], lanes[batch, :warmup_length]
        )
        final_states[:, batch] = (
            deque(_run_steps(network, warmup_indices, final_states[:, batch]), maxlen=1)
            .pop()
            .after
        )

    initial_states = np.empty_like(final_states)
    sums = np.empty((len(lanes), _WINDOWS_PER_LANE, num_labels), final_states.dtype)
    while len(pending):
        initial_states[:, pending] = _propagate_lane_states(final_states)[:, pending]
        for batch in split_into_batches(pending):
            batch_lanes = lanes[batch]
            steps = _run_steps(
                network,
                _input_indices(batch_lanes, batch_lanes),
                initial_states[:, batch],
            )
            probs, final_states[:, batch] = _softmax(network, steps, batch_lanes)
            window_sums = probs.reshape(_WINDOWS_PER_LANE, width, num_labels, -1).sum(
                axis=1
            )
            sums[batch] = np.moveaxis(window_sums, -1, 0)
        pending = np.flatnonzero(
            (
                np.abs(_propagate_lane_states(final_states) - initial_states)
                > _ROUNDING_TOLERANCE
            ).any(axis=(0, 2))
        )
    return sums.reshape(-1, num_labels)[:num_windows]


def compute_gradient(
    network: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradient of mean per-position cross-entropy by backpropagation through time."""
    input_indices = _input_indices(windows, windows)
    steps = list(
        _run_steps(network, input_indices, _zero_states(network, len(windows)))
    )
    valid_mask = (windows.T != PADDING)[:, None]
    d_logits, _ = _softmax(network, steps, windows)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= valid_mask / valid_mask.sum()
    d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

    grads = {name: np.zeros_like(values) for name, values in network.items()}
    grads["bias"] += d_logits.sum(axis=(0, 2))[:, None]
    d_preactivations = np.empty((len(steps), 3, *steps[0].after.shape), d_logits.dtype)
    d_state = np.zeros_like(steps[0].after)
    for t, step in reversed(list(enumerate(steps))):
        reset, update = step.gates
        grads["output"] += d_step_logits[t] @ step.after
        d_state += d_step_logits[t].swapaxes(1, 2) @ network["output"]
        d_candidate = d_state * (1 - update) * _softsign_derivative(step.proposal)
        d_gates = np.stack(
            [d_candidate * step.recalled, d_state * (step.before - step.proposal)]
        )
        d_preactivations[t, :_PROPOSAL] = (
            d_gates * _softsign_derivative(2 * step.gates - 1) / 2
        )
        d_preactivations[t, _PROPOSAL] = d_candidate
        d_hidden_proj = d_preactivations[t].copy()
        d_hidden_proj[_PROPOSAL] *= reset
        grads["recurrent"] += step.before.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (
            d_hidden_proj @ network["recurrent"].swapaxes(2, 3)
        ).sum(axis=0)

    units = d_state.shape[-1]
    flat_indices = (input_indices[..., None] * units + np.arange(units)).ravel()
    for gate, d_embeddings in enumerate(grads["inputs"]):
        d_embeddings.flat = np.bincount(
            flat_indices, d_preactivations[:, gate].ravel(), d_embeddings.size
        )
    return grads


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 64,
    seed: int = 0,
) -> Parameters:
    """Train a network on byte windows with one label each, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    weights = 1 / label_counts[labels]
    batches = iter(
        rng.choice(len(labels), (steps, batch_size), p=weights / weights.sum())
    )

    def compute_next_batch_gradient(network: Parameters) -> Parameters:
        batch = next(batches)
        return compute_gradient(network, windows[batch], labels[batch])

    return minimise(
        compute_next_batch_gradient,
        init_network(units, len(label_counts), rng),
        steps,
        rate=0.03,
    )
