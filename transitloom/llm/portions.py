"""Split a task's input texts into batches to limit the size of intermediate arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_by_bytes(texts: pa.Array, target_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Split non-null texts into consecutive batches; only the last text may overrun `target_bytes`."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*starts.tolist(), len(texts)]))
