"""Tests that small datasets share files but can still be read and overwritten independently."""

from pathlib import Path

import pytest
from pyspark.sql.functions import date_from_unix_date, explode, lit, sequence

from tests.support.compare import collect_sorted_values
from tests.support.odd_data import SLUGS
from transitloom.sources.store import FOLDERS_PER_COMPACTION, TableStore

MANY_SLUGS = [*SLUGS, *(f"town-{index}" for index in range(60))]


@pytest.fixture
def datasets(spark):
    return spark.range(1, numPartitions=1).select(
        explode(lit(MANY_SLUGS)).alias("slug")
    )


def make_days_and_spans(datasets, first_day: int, last_day: int, source: int):
    exploded_df = datasets.withColumn(
        "day", explode(sequence(lit(first_day), lit(last_day)))
    )
    days_df = exploded_df.select("slug", date_from_unix_date("day"), lit(source))
    spans_df = datasets.select(
        "slug", date_from_unix_date(lit(first_day)), lit(None).cast("date")
    )
    return days_df.toDF("slug", "service_date", "source"), spans_df.toDF(
        "slug", "first_day", "last_day"
    )


def test_large_partitions_are_stored_separately_and_compaction_preserves_deletes(
    spark, tmp_path, datasets
):
    store = TableStore(spark, str(tmp_path), "slug", share_below=20)
    large_df = spark.range(20).selectExpr("'large' slug", "int(id) value")
    store.commit({"rows": datasets.withColumn("value", lit(0)).union(large_df)})
    partition_dirs = {
        Path(file).parent.name for file in store.read("rows").inputFiles()
    }
    assert partition_dirs == {"slug=large", "shared=slug"}
    store.commit({"rows": large_df}, emptied=["town"])
    values = range(FOLDERS_PER_COMPACTION + 1)
    for value in values[1:]:
        store.commit(append={"rows": datasets.withColumn("value", lit(value))})
    expected = {(slug, value) for slug in MANY_SLUGS for value in values} - {
        ("town", 0)
    }
    assert collect_sorted_values(
        store.read("rows", set(MANY_SLUGS)), "slug", "value"
    ) == sorted(expected)
    assert len(store.read("rows", set(MANY_SLUGS)).inputFiles()) == 1
