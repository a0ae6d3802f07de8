"""Readers for directories of daily Parquet files, where the date appears only in the file name."""

import datetime
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring_index

from transitloom.execution import materialize
from transitloom.files import SharedPath
from transitloom.sources.folders import dealt_out, is_whole, with_footers
from transitloom.sources.tables import date_in_file_name, create_empty_table


class DailyFile(NamedTuple):
    """File metadata at listing time, with a rejection `reason` if the file is unusable."""

    file_name: str
    size: int
    modified_ms: int
    file_date: datetime.date | None
    reason: str | None


def _parse_file_date(name: str, prefix: str) -> datetime.date | None:
    date_match = re.fullmatch(
        rf"{prefix}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.parquet", name
    )
    try:
        return datetime.date.fromisoformat(date_match[1]) if date_match else None
    except ValueError:
        return None


def list_daily_files(
    spark: SparkSession, folder: str, prefix: str = ""
) -> list[DailyFile]:
    """List non-hidden files, flagging those not named `<prefix>yyyy-MM-dd.parquet` as 'undated'."""
    files = []
    for name, size, modified_ms in SharedPath(spark, folder).files():
        if not name.startswith((".", "_")):
            file_date = _parse_file_date(name, prefix)
            reason = "undated" if file_date is None else None if size else "unreadable"
            files.append(DailyFile(name, size, modified_ms, file_date, reason))
    return files


def read_daily_files(
    spark: SparkSession, folder: str, file_names: set[str], schema: str, keys: list[str]
) -> tuple[DataFrame, set[str]]:
    """Read the given files and return (rows with their `file_date`, unreadable file names).

    A file is unreadable if any part fails to read or its schema lacks one of the `keys`, even if
    it has no rows. Such files are excluded entirely, so a day is never partially ingested.
    """
    if not file_names:
        return create_empty_table(spark, f"{schema}, file_date date"), set()
    paths = [
        f"{SharedPath(spark, folder).qualified}/{name}" for name in sorted(file_names)
    ]
    scan = spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(*paths)
    file_columns = {
        "file_date": date_in_file_name(),
        "file_name": col("_metadata.file_name"),
    }
    # Chunk the rows: one task may read a whole day, and Spark can't split one task's shuffle output.
    chunked = scan.withColumns(
        file_columns | {"run": expr("_metadata.row_index DIV 10000")}
    )
    rows = materialize(chunked.repartition("file_name", "run").drop("run"))
    file_stats = (
        with_footers(dealt_out(spark, "path", paths))
        .withColumn("file_name", substring_index("path", "/", -1))
        .join(rows.groupBy("file_name").count(), "file_name", "left")
    )
    invalid_files = file_stats.filter(~is_whole(lit(keys), col("count"))).select(
        "file_name"
    )
    unreadable_names = {name for (name,) in invalid_files.collect()}
    return (
        rows.filter(~col("file_name").isin(unreadable_names)).drop("file_name"),
        unreadable_names,
    )
