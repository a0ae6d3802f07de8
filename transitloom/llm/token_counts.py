"""Count tokens without materializing them, using a transducer compiled from the tokenizer.

    text -> chunks -> a state map for each chunk -> prefix scan of the maps -> running counts

State map composition is associative, so n chunks need log n passes wherever the chunk boundaries
fall, even inside a word or a multibyte character.
"""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    element_at,
    make_valid_utf8,
    octet_length,
    transform,
)

from transitloom.execution import with_columns_computed_once
from transitloom.llm.expressions import null_to_empty, prefix_scan
from transitloom.llm.portions import batch_by_bytes
from transitloom.llm.state_maps import (
    MAX_CHUNK_BYTES,
    StateMap,
    TransitionTable,
    build_state_maps,
)
from transitloom.llm.token_machine import TokenMachine, read_tokenizer

_OUTCOME_TYPE = pa.struct([("state", pa.int32()), ("tokens", pa.int64())])


def _index_states(maps: list[StateMap]) -> list[list[tuple[int, int]]]:
    """Convert a text's state maps to lists, encoding end states as indices into the next list."""
    next_start_states = [*map(list, maps[1:]), [TokenMachine.start]]
    return [
        [
            (next_states.index(state), token_count)
            for state, token_count in state_map.values()
        ]
        for state_map, next_states in zip(maps, next_start_states)
    ]


def _chunk_maps(
    text: Column, tokenizer: Broadcast, chunk_bytes: int, max_states: int
) -> Column:
    @arrow_udf("array<array<struct<state: int, tokens: bigint>>>")
    def map_chunks(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so cache the compiled transitions there.
        worker_cache = tokenizer.value
        if "table" not in worker_cache:
            worker_cache["table"] = TransitionTable(
                TokenMachine(*worker_cache["rules"]), max_states
            )
        rows = [
            _index_states(maps)
            for batch in batch_by_bytes(texts)
            for maps in build_state_maps(
                worker_cache["table"], batch.to_pylist(), chunk_bytes
            )
        ]
        return pa.array(rows, pa.list_(pa.list_(_OUTCOME_TYPE)))

    return map_chunks(make_valid_utf8(text).cast("binary"))


def compose(earlier: Column, later: Column) -> Column:
    """Compose the state maps of two adjacent text spans."""

    def apply_later_map(outcome: Column) -> Column:
        next_outcome = later[outcome["state"]]
        return next_outcome.withField(
            "tokens", outcome["tokens"] + next_outcome["tokens"]
        )

    return transform(earlier, apply_later_map)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    max_states: int = 300_000,
) -> DataFrame:
    """Count the UTF-8 bytes and tokens in each document's full text, without a shuffle.

    Returns `doc_id`, `n_bytes`, `n_tokens` and `running_tokens`. The last holds the cumulative
    count of finalized tokens after every `chunk_bytes` bytes, for choosing where to split a text.

    `tokenizer_path` is a local `tokenizers` JSON file for a byte-level BPE tokenizer. No special
    tokens are added, and each one already in the text counts as a single token.

    Null or empty text has no tokens, and invalid UTF-8 counts as U+FFFD. Texts of any length and
    rows with null or duplicate IDs are counted normally. Each worker caches about `max_states`
    states. Neither `max_states` nor `chunk_bytes` affects the totals.
    """
    if not 4 <= chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"A chunk must have from 4 to {MAX_CHUNK_BYTES} bytes.")
    rules = read_tokenizer(tokenizer_path)
    tokenizer = docs.sparkSession.sparkContext.broadcast({"rules": rules})
    text = null_to_empty("text")
    docs_with_maps = docs.select(
        "doc_id",
        octet_length(text).cast("bigint").alias("n_bytes"),
        _chunk_maps(text, tokenizer, chunk_bytes, max_states).alias("maps"),
    )
    running_counts = transform(
        prefix_scan(col("maps"), compose), lambda prefix: prefix[0]["tokens"]
    )
    return with_columns_computed_once(
        docs_with_maps, {"running_tokens": running_counts}
    ).select(
        "doc_id",
        "n_bytes",
        element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )
