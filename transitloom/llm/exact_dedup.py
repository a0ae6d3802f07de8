"""Incremental exact deduplication of batches against a persistent index of text digests."""

import json
import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    sha2,
    translate,
    unhex,
)

from transitloom.execution import materialize
from transitloom.files import SharedPath
from transitloom.llm.bucketed import BucketedFolder, get_shuffle_partitions
from transitloom.llm.expressions import null_to_empty
from transitloom.llm.identity import identity, select_by_identity

_ENTRY_SCHEMA = "digest binary, owner struct<doc_id: bigint, text_hash: bigint>"
_ENTRIES_PER_BUCKET = 4_000_000


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the text after lowercasing only A-Z. Null is treated as empty."""
    lowercased = translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return unhex(sha2(lowercased, 256))


def _choose_bucket_count(entries: DataFrame) -> int:
    required_buckets = math.ceil(entries.count() / _ENTRIES_PER_BUCKET)
    return max(required_buckets, get_shuffle_partitions(entries.sparkSession))


class DigestIndex:
    """A persistent index that maps each ingested text's digest to its canonical document.

    The index is bucketed and sorted by digest, so batches are merge-joined against it bucket by
    bucket without shuffling the index. The bucket count is fixed at creation: either `buckets`, or
    a count sized for the first batch and no smaller than the session's shuffle partition count.
    Concurrent writers are not supported. Texts are hashed in full, regardless of length.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark, self._folder = spark, folder
        self._layout = SharedPath(spark, folder) / "layout.json"
        if buckets and self.buckets is None:
            self._create(buckets)

    @property
    def buckets(self) -> int | None:
        """The number of buckets, or None if the first batch has yet to determine it."""
        return (
            json.loads(self._layout.read_text())["buckets"]
            if self._layout.exists()
            else None
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text with its `digest` and `owner` (canonical document)."""
        if self.buckets is None:
            return self._spark.createDataFrame([], _ENTRY_SCHEMA)
        return self._stored().read()

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return rows.join(self.entries().hint("merge"), "digest", "left_anti")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Add a batch's new texts to the index and return a deduplication result for each row.

        An already indexed text keeps its existing owner. Among new duplicates, the row with the
        largest `doc_id` is kept; null ids rank lowest, and only one copy of a repeated row is kept.
        The operation is idempotent, even after a crash: a rerun adds no duplicate entries and
        returns the same rows.

        The output columns are `doc_id`, `keep_id`, `group_size` (rows in the batch with that text),
        `kept`, `digest` and `identity`. Only digests are shuffled, and duplicates are counted
        before the shuffle.
        """
        hashed_docs = materialize(
            docs.select(
                text_digest("text").alias("digest"),
                identity(),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        identity_counts = materialize(
            hashed_docs.groupBy("digest", col("identity").alias("owner")).agg(
                count("*").alias("repeats"), F.max("row_no").alias("kept_row")
            )
        )
        digest_counts = materialize(
            identity_counts.groupBy("digest").agg(
                F.max("owner").alias("owner"), F.sum("repeats").alias("group_size")
            )
        )
        if self.buckets is None:
            self._create(_choose_bucket_count(digest_counts))
        self._append(self.unseen(digest_counts))

        # Materialize first: Spark only splits skewed keys when both join sides are plain shuffles.
        with_owners = digest_counts.drop("owner").join(
            self.entries().hint("merge"), "digest"
        )
        groups = materialize(
            with_owners.join(identity_counts, ["digest", "owner"], "left")
        )
        keep_id = col("owner.doc_id").alias("keep_id")
        is_kept = col("row_no").eqNullSafe(col("kept_row"))
        return hashed_docs.join(groups, "digest").select(
            "identity.doc_id",
            keep_id,
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "identity",
        )

    def keep_new(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return its deduplicated rows with all their columns."""
        return select_by_identity(docs, self.admit(docs).filter("kept"))

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy that merges the per-batch files into one file per bucket.

        By default, the bucket count is chosen from the current size of the index.
        """
        new_index = DigestIndex(
            self._spark, folder, buckets or _choose_bucket_count(self.entries())
        )
        new_index._append(new_index.unseen(self.entries()))
        return new_index

    def _create(self, buckets: int) -> None:
        self._layout.write_text(json.dumps({"buckets": buckets}))

    def _stored(self) -> BucketedFolder:
        folder = f"{self._folder}/entries"
        return BucketedFolder(
            self._spark, folder, _ENTRY_SCHEMA, "digest", self.buckets
        )

    def _append(self, entries: DataFrame) -> None:
        table = self._stored()
        table.append(entries.repartition(table.buckets, "digest"))
