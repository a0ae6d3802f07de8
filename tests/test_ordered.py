"""Tests for running totals over groups that span many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when, xxhash64

from tests.support.compare import assert_same_rows, collect_rows
from transitloom.operators.ordered import number_rows, running_totals


@pytest.fixture
def skewed(spark):
    """Return rows with 50% null keys. Partition coalescing is disabled to mimic a large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session.range(5000).select(
        when(col("id") % 2 == 0, col("id") % 14).alias("key"),
        xxhash64("id").cast("string").alias("name"),
        (F.hash("id") % 100).alias("value"),
    )


def test_number_rows_matches_window_row_number(skewed):
    order = [desc("value"), "name"]
    window = Window.partitionBy("key").orderBy(*order)
    expected = skewed.withColumn("no", row_number().over(window))
    assert_same_rows(
        collect_rows(number_rows(skewed, ["key"], order, "no", 1)),
        collect_rows(expected),
    )


def test_running_totals_match_window_sum_and_max(skewed):
    window = Window.partitionBy("key").orderBy("name")
    value = col("value")
    totals = {"sum": F.sum(value).over(window), "max": F.max(value).over(window)}
    expected = skewed.withColumns(totals)
    actual = running_totals(skewed, ["key"], ["name"], {"sum": value}, {"max": value})
    assert_same_rows(collect_rows(actual), collect_rows(expected))
