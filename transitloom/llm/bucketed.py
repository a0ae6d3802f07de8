"""Parquet folders bucketed and sorted by a join key to avoid shuffling them in joins."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from transitloom.files import SharedPath


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet folder with the given `schema`, hashed by `key` into `buckets` buckets.

    Spark reads bucketing metadata only from its catalog. The folder is temporarily registered as
    an external table for each read or write, so it needs no persistent metastore and any later
    session can open it.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    buckets: int

    def read(self) -> DataFrame:
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append rows. Each task writes one sorted file per bucket it has rows for."""
        with self._in_catalog() as table_name:
            df.select(*self.spark.table(table_name).columns).write.insertInto(
                table_name
            )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        table_name = f"bucketed_{uuid.uuid4().hex}"
        path = SharedPath(self.spark, self.folder)
        path.make_folder()
        location = path.qualified.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
