"""Fetch captured pages from a web archive, resolving revisit records to their original payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from transitloom.execution import materialize
from transitloom.llm.capture_index import CaptureIndex
from transitloom.llm.warc import read_records


def fetch_pages(captures: DataFrame, index: CaptureIndex, folder: str) -> DataFrame:
    """Read the record for each capture, filling each revisit's `payload` from its original response.

    A revisit references the URL of the original response, which is looked up in the index and read
    only once, however many revisits refer to it. `refers_to_page` is that response's `page_id`.
    Both `payload` and `refers_to_page` are null if the response is missing from the archives.
    """
    records = materialize(read_records(captures, folder))
    is_revisit = col("record_type") == "revisit"
    revisits = records.filter(is_revisit)
    original_captures = index.lookup(
        revisits.select(col("refers_to_url").alias("url"))
    ).filter(~is_revisit)
    responses = read_records(original_captures, folder).select(
        "record_id", "page_id", "payload"
    )
    resolved_revisits = revisits.drop("payload").join(
        materialize(responses.toDF("refers_to", "refers_to_page", "payload")),
        "refers_to",
        "left",
    )
    return records.filter(~is_revisit).unionByName(
        resolved_revisits, allowMissingColumns=True
    )
