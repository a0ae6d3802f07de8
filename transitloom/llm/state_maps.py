"""Data-parallel execution of a counting transducer over text chunks.

A chunk's state map gives the end state and emitted count for each possible start state. Only
candidate states are included: one predicted from the bytes just before the chunk, plus any other
end states of the previous chunk. Based on Mytkowicz, Musuvathi and Schulte, "Data-parallel
finite-state machines" (2014).
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate, pairwise

import numpy as np

from transitloom.llm.token_machine import END, TokenMachine

StateMap = dict[Hashable, tuple[Hashable, int]]

MAX_CHUNK_BYTES = 1 << 20

_LOOKBACK_BYTES = 32
_SLOT_BITS, _STATE_BITS, _COUNT_BITS = 22, 22, 11
_HASH_MULTIPLIER = 0x9E3779B1


class TransitionTable:
    """An array-backed cache of state transitions and their counts, for vectorized lookups.

    The machine has too many states to enumerate, but real texts visit few of them, so transitions
    are compiled lazily. The cache is cleared once it exceeds `max_states` states, which bounds
    memory usage without affecting results.
    """

    def __init__(self, machine: TokenMachine, max_states: int):
        self.machine = machine
        self._max_states = min(max_states, (1 << _STATE_BITS) - 2 * MAX_CHUNK_BYTES)
        self._forget()

    def _forget(self) -> None:
        self._states, self._numbers = [], {}
        # Slot layout, from high to low bits: state ID, input byte, next state ID, count.
        self._slots = np.full(1 << _SLOT_BITS, -1, np.int64)

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        next_state, count = self.machine.step(self._states[key >> 8], key & 0xFF)
        return (key << _STATE_BITS | self._number(next_state)) << _COUNT_BITS | count

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        slots = ((keys * _HASH_MULTIPLIER) & 0xFFFFFFFF) >> (32 - _SLOT_BITS)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries >> (_STATE_BITS + _COUNT_BITS) != keys)
        if len(misses):
            missing_keys = keys[misses].tolist()
            compiled = {key: self._compile(key) for key in set(missing_keys)}
            self._slots[slots[misses]] = entries[misses] = [
                compiled[key] for key in missing_keys
            ]
        return entries

    def run(
        self, start_states: Sequence[Hashable], rows: np.ndarray
    ) -> list[tuple[Hashable, int]]:
        """Run each row of bytes from its start state and return its end state and count."""
        results = []
        batch_size = MAX_CHUNK_BYTES // rows.shape[1]
        for i in range(0, len(rows), batch_size):
            if len(self._states) > self._max_states:
                self._forget()
            states = np.array(
                [self._number(state) for state in start_states[i : i + batch_size]]
            )
            counts = np.zeros_like(states)
            for column in np.ascontiguousarray(rows[i : i + batch_size].T):
                transitions = self._transitions(states << 8 | column)
                counts += transitions & (2**_COUNT_BITS - 1)
                states = (transitions >> _COUNT_BITS) & (2**_STATE_BITS - 1)
            results += zip(
                (self._states[state] for state in states.tolist()), counts.tolist()
            )
        return results


def _guess_start_states(table: TransitionTable, chunks: np.ndarray) -> list[Hashable]:
    """Predict each chunk's start state from the last few complete characters before it."""
    lookback = np.roll(chunks[:, -_LOOKBACK_BYTES:], 1, axis=0)
    lookback[np.logical_and.accumulate(lookback >> 6 == 0b10, axis=1)] = END[0]
    return [
        state for state, _ in table.run([table.machine.start] * len(chunks), lookback)
    ]


def build_state_maps(
    table: TransitionTable, texts: list[bytes], chunk_bytes: int
) -> list[list[StateMap]]:
    """Build a state map for each chunk of each text.

    Every end state of a chunk is a key in the next chunk's map. Each text is padded with at least
    one `END`, so its last chunk ends in the machine's initial state.
    """
    chunk_counts = [len(text) // chunk_bytes + 1 for text in texts]
    padded = b"".join(
        text.ljust(n * chunk_bytes, END) for text, n in zip(texts, chunk_counts)
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, chunk_bytes)
    # Chunks in a long repeating pattern share the same misprediction, so correct them together.
    contexts = list(
        zip(
            np.repeat(range(len(texts)), chunk_counts).tolist(),
            _guess_start_states(table, chunks),
        )
    )
    chunks_by_context = defaultdict(list)
    for i, context in enumerate(contexts):
        chunks_by_context[context].append(i)

    maps: list[StateMap] = [{} for _ in contexts]
    pending = {(context, context[1]) for context in chunks_by_context}
    while pending:
        runs = [
            (i, state) for context, state in pending for i in chunks_by_context[context]
        ]
        chunk_indices, start_states = map(list, zip(*runs))
        outcomes = table.run(start_states, chunks[chunk_indices])
        for (i, state), outcome in zip(runs, outcomes):
            maps[i][state] = outcome
        pending = {
            (contexts[i + 1], end_state)
            for i, (end_state, _) in zip(chunk_indices, outcomes)
            if i + 1 < len(maps) and end_state not in maps[i + 1]
        }
    return [
        maps[start:end] for start, end in pairwise(accumulate(chunk_counts, initial=0))
    ]
