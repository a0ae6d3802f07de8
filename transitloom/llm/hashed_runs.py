"""Compute the CRC-32 of every word n-gram without building the n-gram strings.

CRCs are linear: the CRC of a concatenation is the suffix's CRC XORed with the prefix's CRC shifted
by the suffix length. Checksums can therefore be precomputed per distinct word, and extending an
n-gram by one word costs four table lookups.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def _build_crc_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build CRC shift lookup tables, indexed by CRC byte position, suffix length and byte value."""
    shifted_bits = [
        [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
        for zeros in map(bytes, lengths.tolist())
    ]
    bit_contributions = (
        np.array(shifted_bits, np.uint32).reshape(-1, 4, 8).swapaxes(0, 1)
    )
    tables = np.zeros((4, len(lengths), 1), np.uint32)
    for bit in range(8):
        tables = np.concatenate(
            [tables, tables ^ bit_contributions[:, :, bit, None]], axis=2
        )
    return tables.reshape(4, 256 * len(lengths))


def ngram_checksums(
    texts: pa.Array, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source text indices and CRC-32s of all n-grams, for each n up to `max_words`.

    Texts must be non-null bytes. The words of an n-gram are joined by a single space.
    """
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in texts.to_pylist()],
        pa.large_binary(),
    )
    tokens = pc.split_pattern(normalized, b" ")
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = pc.dictionary_encode(tokens.values.filter(is_word))
    vocabulary = encoded.dictionary.to_pylist()
    word_ids = encoded.indices.to_numpy()

    checksums = np.fromiter(map(zlib.crc32, vocabulary), "<u4")[word_ids]
    suffix_crcs = np.fromiter((zlib.crc32(b" " + word) for word in vocabulary), "<u4")[
        word_ids
    ]
    lengths, length_indices = np.unique(
        pc.binary_length(encoded.dictionary), return_inverse=True
    )
    tables = _build_crc_shift_tables(lengths + 1)
    table_offsets = 256 * length_indices[word_ids]
    yield text_indices, checksums
    for prefix_len in range(1, max_words):
        prefix_crc_bytes = checksums[:-1].view(np.uint8).reshape(-1, 4)
        checksums = suffix_crcs[prefix_len:].copy()
        for byte_index, table in enumerate(tables):
            checksums ^= table.take(
                table_offsets[prefix_len:] + prefix_crc_bytes[:, byte_index]
            )
        is_same_text = text_indices[prefix_len:] == text_indices[:-prefix_len]
        yield text_indices[prefix_len:][is_same_text], checksums[is_same_text]
