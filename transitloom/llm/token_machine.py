"""Compile a byte-level BPE tokenizer into a deterministic transducer that counts tokens.

    bytes -> special tokens and characters -> pre-tokens -> merges -> token count

Each of the three stages is finite-state, and the transducer's state combines all three. A
transition emits the number of newly finalized tokens, which later input cannot change.
"""

import json
import math
from bisect import bisect_left
from collections import defaultdict
from functools import cache
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc

# Sentinel byte that never occurs in valid UTF-8. It flushes pending tokens and resets the state.
END = b"\xff"
MAX_TOKEN_BYTES = 1024
MAX_VOCABULARY_BYTES = 32 << 20

# The pre-tokenizer pattern matches these contractions first, then runs of one character class.
_CONTRACTIONS = {b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"}
_CONTRACTION_STARTS = {b"'", b"'r", b"'v", b"'l"}
_NOTHING, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_WHITE_SPACE = {*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)}
_WHITE_SPACE |= {0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
_EMPTY_WORD = (0, (), ())

Merges = list[tuple[bytes, bytes]]


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def read_tokenizer(path: str) -> tuple[Merges, list[bytes]]:
    """Read the merges, in rank order, and special tokens from a local `tokenizers` JSON file.

    Raises `ValueError` if the transducer cannot reproduce the tokenizer's counts.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        model.get("ignore_merges"),
        *(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer.")
    alphabet = _byte_alphabet()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [tuple(bytes(map(alphabet.get, part)) for part in pair) for pair in pairs]
    special_tokens = [token["content"].encode() for token in added_tokens]
    _validate_tokenizer_rules(merges, special_tokens)
    return merges, special_tokens


def _validate_tokenizer_rules(merges: Merges, special_tokens: list[bytes]) -> None:
    vocab = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if left not in vocab or right not in vocab or left + right in vocab:
            raise ValueError(
                "Each merge must make a new token out of two earlier ones."
            )
        vocab.add(left + right)
    sizes = [len(token) for token in [*vocab, *special_tokens]]
    if max(sizes) > MAX_TOKEN_BYTES or sum(sizes) > MAX_VOCABULARY_BYTES:
        raise ValueError("The tokenizer is too large to send to every executor.")
    if any(inner in outer for inner, outer in permutations(special_tokens, 2)):
        raise ValueError("No special string may be part of another.")


def _kind_of(character: bytes) -> int:
    if character == END:
        return _NOTHING
    if ord(character.decode()) in _WHITE_SPACE:
        return _SPACE
    # Arrow supports a newer Unicode version than Python does.
    text = pa.scalar(character, pa.string())
    if pc.utf8_is_alpha(text).as_py():
        return _LETTER
    return _NUMBER if pc.utf8_is_numeric(text).as_py() else _SIGN


def _utf8_char_length(lead_byte: int) -> int:
    return (
        1
        if lead_byte == END[0]
        else 1 + (lead_byte >= 0xC0) + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
    )


class TokenMachine:
    """A token-counting transducer built from BPE merges and special tokens. States are hashable.

    A token's ID is its byte value, or 256 plus its merge rank for a merged token.
    """

    start = (b"", _NOTHING, b"", _EMPTY_WORD)

    def __init__(self, merges: Merges, special_tokens: list[bytes]):
        self._specials = set(special_tokens)
        self._special_starts = {
            text[:end] for text in special_tokens for end in range(1, len(text))
        }
        self._kind_of = cache(_kind_of)
        self._right_part: dict[int, int] = {}
        self._extensions = defaultdict(list)
        self._extensions_by_byte = defaultdict(list)
        vocab = {bytes([byte]): byte for byte in range(256)}
        for token, (left, right) in enumerate(merges, 256):
            vocab[left + right], self._right_part[token] = token, vocab[right]
            self._extensions[vocab[left]].append(token)
            self._extensions_by_byte[vocab[left], right[0]].append((token, right[1:]))

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """Consume one byte of valid UTF-8, or `END`, and return the next state and token count."""
        buffer, run_class, deferred, word = state
        buffer, emitted = buffer + bytes([byte]), 0
        while buffer and buffer not in self._special_starts:
            if buffer in self._specials:
                buffer, emitted = END, emitted + 1
            char_length = _utf8_char_length(buffer[0])
            if len(buffer) < char_length:
                break
            run_class, deferred, output = self._split(
                run_class, deferred, buffer[:char_length]
            )
            buffer = buffer[char_length:]
            for out_byte in output:
                word, count = (
                    (_EMPTY_WORD, word[0])
                    if out_byte == END[0]
                    else self._merge(word, out_byte)
                )
                emitted += count
        return (buffer, run_class, deferred, word), emitted

    def _split(
        self, run_class: int, deferred: bytes, character: bytes
    ) -> tuple[int, bytes, bytes]:
        """Pre-tokenize one character and return the run's class, deferred bytes and output bytes.

        `END` delimits pre-tokens in the output. A contraction prefix is deferred, as is the last
        whitespace character, which belongs to the next pre-token if non-whitespace follows.
        """
        char_class = self._kind_of(character)
        if deferred in _CONTRACTION_STARTS:
            if deferred + character in _CONTRACTIONS:
                return _NOTHING, b"", deferred + character + END
            if deferred + character in _CONTRACTION_STARTS:
                return run_class, deferred + character, b""
            run_class, flushed = (
                (_LETTER, b"'" + END + deferred[1:])
                if deferred[1:]
                else (_SIGN, deferred)
            )
        elif not deferred:
            flushed = b""
        elif char_class == _SPACE:
            return _SPACE, character, deferred
        elif char_class == _NOTHING:
            flushed = deferred
        else:
            run_class = char_class if deferred == b" " else _SPACE
            flushed = END + deferred

        if char_class == run_class != _NOTHING:
            return run_class, b"", flushed + character
        if char_class == _SPACE or character in _CONTRACTION_STARTS:
            return char_class, character, flushed + END
        return char_class, b"", flushed + END + character

    def _merge(self, word: tuple, byte: int) -> tuple[tuple, int]:
        """Consume one byte of a pre-token and return its new state and the finalized token count.

        The state has three parts:

        - `pending`: the number of tokens left to emit if the pre-token ended here.
        - `frontier`: tokens that were rightmost at some point during merging, each with its last
          extension (in merge order) that would apply before the token is merged to the left.
        - `partials`: partially matched extensions of earlier frontiers, with their remaining bytes.

        Entries in `frontier` and `partials` also carry an offset: the number of pending tokens
        that precede them.
        """
        pending, frontier, partials = word
        matches = [
            (token, rest[1:], offset)
            for token, rest, offset in partials
            if rest[0] == byte
        ]
        for suffix, max_token, offset in frontier:
            extensions = self._extensions_by_byte.get((suffix, byte), ())
            matches += [
                (token, rest, offset)
                for token, rest in extensions
                if token <= max_token
            ]
        matches.sort()

        suffixes = [(byte, pending)]
        for token, rest, offset in matches:
            if not rest and self._right_part[token] == suffixes[-1][0]:
                suffixes.append((token, offset))
        pending, frontier, parent_token = suffixes[-1][1] + 1, [], math.inf
        for suffix, offset in reversed(suffixes):
            extensions = self._extensions.get(suffix, ())
            if num_eligible := bisect_left(extensions, parent_token):
                frontier.append((suffix, extensions[num_eligible - 1], offset))
            parent_token = suffix

        partials = [entry for entry in matches if entry[1]]
        finalized = min([pending, *(offset for _, _, offset in frontier + partials)])
        frontier = tuple(
            (suffix, max_token, offset - finalized)
            for suffix, max_token, offset in frontier
        )
        partials = tuple(
            (token, rest, offset - finalized) for token, rest, offset in partials
        )
        return (pending - finalized, frontier, partials), finalized
