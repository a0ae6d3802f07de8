"""Word and line statistics used by text quality rules."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, split

from transitloom.llm.expressions import WORD_PATTERN, null_to_empty

_WINDOW_SIZE = 3
_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
)


def _compute_word_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    counts = Counter(words)
    # Use the index of each n-gram's first occurrence as its ID.
    first_seen: dict[tuple[bytes, ...], int] = {}
    ngrams = zip(*(words[shift:] for shift in range(_WINDOW_SIZE)))
    ngram_ids = np.fromiter(
        map(first_seen.setdefault, ngrams, range(len(words))), np.int64
    )
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    n_repeat_words = int(
        np.minimum(np.diff(repeat_starts, prepend=-_WINDOW_SIZE), _WINDOW_SIZE).sum()
    )
    word_chars = len(b"".join(words).decode(errors="replace"))
    return (
        len(words),
        word_chars,
        len(counts),
        max(counts.values(), default=0),
        n_repeat_words,
    )


def word_counts(text: Column | str) -> Column:
    """Compute a struct of word statistics over the full text, all 0 for null or blank text.

    `word_chars` is the number of code points in words, `n_top_word` is the count of the most
    frequent word, and `n_repeat_words` is the number of words covered by any repeated trigram.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in _COUNT_FIELDS))
    def count_words(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.int64()) for name in _COUNT_FIELDS])
        return pa.array(
            [_compute_word_stats(value.as_py()) for value in texts], struct_type
        )

    return count_words(null_to_empty(text).cast("binary"))


def non_blank_lines(text: Column | str) -> Column:
    """Return the lines of a text that contain at least one word."""
    return F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
