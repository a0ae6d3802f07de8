"""Compact keys that identify documents without their full text, even with null or duplicate ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64


def identity() -> Column:
    """Build a non-null `identity` key shared by rows with the same id and text."""
    # Make the fields nullable to match stored tables; casting at join time would add a shuffle.
    key = struct("doc_id", xxhash64("text"))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>").alias("identity")


def select_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `identity` in `identities`.

    Texts are shuffled once, on a key that includes the id, so large duplicate groups are spread
    across tasks. Rows with the same id and text are deduplicated within each task before the
    shuffle, and the retained row is chosen deterministically.
    """
    keyed_docs = docs.select(identity(), struct("*").alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    deduplicated = keyed_docs.withColumn("place", row_number).filter(col("place") == 1)
    # Avoid a semi join: Spark would push it below the window and shuffle the texts for both.
    return deduplicated.join(
        identities.select("identity").distinct(), "identity"
    ).select("row.*")
