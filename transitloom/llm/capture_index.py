"""A two-level index for looking up web archive captures by URL, site or domain.

    <folder>/<shard>.cdxj.gz   captures as `key timestamp {json}` lines, sorted by key and stored
                               in independently compressed blocks
    <folder>/<shard>.idx       sparse block index: first key, last key and byte range of each block
    <folder>/shards            manifest table with one row per shard, written last

A lookup uses binary search to find the shard, then the block, then the matching lines, so it only
reads the byte ranges of blocks that may contain the key.
"""

import gzip
import json
from bisect import bisect_left
from functools import lru_cache, partial
from itertools import batched, chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from transitloom.files import SharedPath
from transitloom.llm.bucketed import get_shuffle_partitions
from transitloom.llm.urls import url_key
from transitloom.llm.warc import CAPTURE_SCHEMA
from transitloom.sources.task_files import (
    AtomicFileWriter,
    Rows,
    open_for_ranges,
    stream_rows,
)

_SHARD_SCHEMA = "first string, last string, blocks string, directory string"
_BLOCK_LOOKUP_SCHEMA = (
    "blocks string, offset bigint, length bigint, low string, high string"
)
_BLOCKS_PER_SHARD = 50_000
# Keys never contain these sentinels, so they sort before and after any possible key suffix.
_LOWEST, _HIGHEST = "\x00", "\U0010ffff"


def _write_shards(folder: str, block_lines: int, entries: Rows) -> Rows:
    blocks = batched(entries, block_lines)
    for first_block in blocks:
        shard_writer = AtomicFileWriter(folder)
        index_writer = AtomicFileWriter(folder)
        block_index = []
        for block in chain([first_block], islice(blocks, _BLOCKS_PER_SHARD - 1)):
            lines = "".join(f"{entry['key']} {entry['capture']}\n" for entry in block)
            byte_range = shard_writer.append(
                gzip.compress(lines.encode(), compresslevel=6, mtime=0)
            )
            block_index.append(
                {"first": block[0]["key"], "last": block[-1]["key"], **byte_range}
            )
        index_writer.append(json.dumps(block_index).encode())
        yield {
            "first": block_index[0]["first"],
            "last": block_index[-1]["last"],
            "blocks": shard_writer.publish_by_content(".cdxj.gz"),
            "directory": index_writer.publish_by_content(".idx"),
        }


def _filter_overlapping(key_ranges: list[dict], low: str, high: str) -> list[dict]:
    """Return the shards or blocks that overlap `[low, high)`. The input must be sorted by key."""
    start = bisect_left(key_ranges, low, key=itemgetter("last"))
    return key_ranges[
        start : bisect_left(key_ranges, high, start, key=itemgetter("first"))
    ]


def _find_blocks(folder: str, shards: list[dict], searches: Rows) -> Rows:
    @lru_cache(maxsize=2)
    def load_block_index(filename: str) -> list[dict]:
        with open_for_ranges(f"{folder}/{filename}") as index_file:
            return json.loads(index_file.read())

    for search in searches:
        for shard in _filter_overlapping(shards, **search):
            for block in _filter_overlapping(
                load_block_index(shard["directory"]), **search
            ):
                yield {"blocks": shard["blocks"], **block, **search}


def _search_blocks(folder: str, wanted: Rows) -> Rows:
    by_block = groupby(wanted, itemgetter("blocks", "offset", "length"))
    for (filename, offset, length), searches in by_block:
        with open_for_ranges(f"{folder}/{filename}") as shard_file:
            block = gzip.decompress(shard_file.read_at(length, offset)).decode()
        keys, _, captures = zip(
            *(line.split(" ", 2) for line in block.split("\n")[:-1])
        )
        for search in searches:
            for i in range(
                bisect_left(keys, search["low"]), bisect_left(keys, search["high"])
            ):
                yield {"url_key": keys[i], "capture": captures[i]}


class CaptureIndex:
    """A capture index written by `build`. Only the shard manifest is held in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedPath(spark, folder).qualified
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
        self._shards = [shard.asDict() for shard in sorted(shards)]

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = 256
    ) -> "CaptureIndex":
        """Build an index in a new folder, sharding the captures by sorted range partition.

        Captures for a single host, or even a single URL, may span many blocks and shards. Captures
        without a URL are indexed under the null URL. `captures` is scanned twice, once to sample
        the range boundaries, so it should be materialized.
        """
        capture_json = to_json(struct(*StructType.fromDDL(CAPTURE_SCHEMA).names))
        timestamp = coalesce(regexp_replace("date", "[^0-9]", ""), lit("-"))
        entries = captures.select(
            url_key("url").alias("key"),
            concat_ws(" ", timestamp, capture_json).alias("capture"),
        )
        sorted_entries = entries.repartitionByRange(
            *entries.columns
        ).sortWithinPartitions(entries.columns)
        target = SharedPath(captures.sparkSession, folder)
        target.make_folder()
        shards = stream_rows(
            sorted_entries,
            partial(_write_shards, target.qualified, block_lines),
            _SHARD_SCHEMA,
        )
        shards.write.parquet(f"{folder}/shards")
        return cls(captures.sparkSession, folder)

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return each capture that shares a key with an input `url`, once, with its `url_key`."""
        return self._search(urls, url_key("url"), _LOWEST)

    def under_prefix(self, prefixes: DataFrame) -> DataFrame:
        """Return the captures whose key starts with a `prefix`, once per matching prefix.

        `com,example)/docs` matches a section of a site; `com,example,` matches all its subdomains.
        """
        return self._search(
            prefixes.filter(col("prefix").isNotNull()), col("prefix"), _HIGHEST
        )

    def _search(self, df: DataFrame, low: Column, high_suffix: str) -> DataFrame:
        lower_bounds = df.select(low.alias("low")).distinct()
        # Sort by key so each task only loads the block indexes of a few shards, one at a time.
        searches = lower_bounds.orderBy("low").withColumn(
            "high", concat("low", lit(high_suffix))
        )
        block_lookups = stream_rows(
            searches,
            partial(_find_blocks, self._folder, self._shards),
            _BLOCK_LOOKUP_SCHEMA,
        )
        partition_cols = ["blocks", "offset"]
        partitioned = block_lookups.repartition(
            get_shuffle_partitions(self._spark), *partition_cols
        )
        matches = stream_rows(
            partitioned.sortWithinPartitions(partition_cols),
            partial(_search_blocks, self._folder),
            "url_key string, capture string",
        )
        return matches.select(
            "url_key", inline(array(from_json("capture", CAPTURE_SCHEMA)))
        )
