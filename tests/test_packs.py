"""Tests that groups differing by a constant offset are shuffled as nearly identical arrays."""

import pyarrow as pa
import pyarrow.compute as pc

from transitloom.operators.gathering import _combine_with_first, _pack_offset_encoded


def test_offset_encoded_groups_differ_only_in_base_value_and_round_trip():
    trips = list("aabbaabb")
    times = [160, 100, 900, None, None, 220, 1020, 960]
    (packed,) = _pack_offset_encoded(
        ["trip"], iter([pa.record_batch({"trip": trips, "time": times})])
    )
    assert packed["time"].to_pylist() == [[None, 100, 60, 120], [None, 900, 60, 120]]
    assert _combine_with_first(packed["time"][1:], pc.add).to_pylist() == [
        None,
        900,
        960,
        1020,
    ]
