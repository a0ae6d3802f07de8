"""Tests that chunked CSV parsing returns the same records as Python's csv.reader."""

import csv
import io
import random

import pyarrow as pa

from tests.support.builders import make_zip
from transitloom.sources import unzip


def reference_csv_rows(text: str, columns: list[str]):
    header, *records = list(
        filter(None, csv.reader(io.StringIO(text, newline="")))
    ) or [[]]
    yield list(dict.fromkeys(header))
    for record in records:
        padded = record + [""] * len(header)
        yield [
            padded[header.index(name)] if name in header else None for name in columns
        ]


def test_ragged_records_with_and_without_quotes(monkeypatch):
    monkeypatch.setattr(unzip, "_CHUNK_CHARACTERS", 7)
    monkeypatch.setattr(unzip, "_BATCH_RECORDS", 3)
    # Generate deliberately malformed files; every second file may contain quotes.
    rng = random.Random(0)
    tokens = [",", ",", "\n", "\r", "\r\n", "a", "b", " ", "é", "\x0b"]
    texts = [
        "".join(rng.choices(tokens + ['"'] * (n % 2), k=n % 41)) for n in range(500)
    ]
    archives = [make_zip({"stops.txt": text}) for text in texts]
    batch = pa.record_batch({"resource_id": range(len(texts)), "archive": archives})
    actual = pa.Table.from_batches(
        unzip.split_archives(["stops"], {"stops": ["b", "a"]}, [batch])
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (resource_id, "stops", line_no, cells)
        for resource_id, text in enumerate(texts)
        for line_no, cells in enumerate(reference_csv_rows(text, ["b", "a"]))
    ]
