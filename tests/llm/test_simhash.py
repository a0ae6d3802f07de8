"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations
from unittest import mock

import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from transitloom.execution import materialize
from transitloom.llm import queries, simhash
from transitloom.llm.simhash import near_duplicate_groups, near_duplicate_edges


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def reference_hamming_groups(fingerprints: set[int], max_distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def reference_components(rows: list[tuple], format_fingerprint):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_hamming_groups({value for _, value in fingerprints}, 3)
    for doc_id, value in fingerprints:
        member_ids = [
            id_
            for id_, other in fingerprints
            if other in groups[value] and id_ is not None
        ]
        min_id = min(member_ids, default=None)
        yield {
            "doc_id": doc_id,
            "fingerprint": format_fingerprint(value),
            "component_id": min_id,
        }


def test_query_matches_all_pairs_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = reference_components(rows, "{:016x}".format)
    assert_same_rows(collect_rows(queries.near_duplicates(spark, sample_dir)), expected)


def test_edge_cases_and_near_duplicates(spark):
    long_text = generate_text(3000, seed=5)
    rows = [
        *EDGE_CASE_ROWS,
        (100, long_text),
        (101, f"{long_text} more"),
        (None, f"Before {long_text}"),
    ]
    expected = list(reference_components(rows, signed))
    assert [row["component_id"] for row in expected[-3:]] == [100] * 3
    actual_df = near_duplicate_groups(documents(spark, rows))
    assert_same_rows(collect_rows(actual_df.drop("first")), expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_form_same_components_as_all_pairs_reference(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(4):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    signed_edges = collect_sorted_values(
        near_duplicate_edges(fingerprints_df.coalesce(1), distance), "src", "dst"
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert len(set(edges)) == len(edges)
    assert all(0 < (src ^ dst).bit_count() <= distance for src, dst in edges)
    assert find_connected_components(fingerprints, edges) == reference_hamming_groups(
        fingerprints, distance
    )


@pytest.mark.parametrize(("distance", "variants_per_pass"), [(2, 6_000), (3, 30_000)])
def test_multi_pass_edges_match_single_pass(spark, distance, variants_per_pass):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(58))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        for centre in centres
        for n_flips in range(5)
    }
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    fingerprints_df = materialize(fingerprints_df.coalesce(1))
    expected = collect_sorted_values(
        near_duplicate_edges(fingerprints_df, distance), "src", "dst"
    )

    with mock.patch.object(
        simhash, "materialize", wraps=materialize
    ) as materialize_spy:
        assert (
            collect_sorted_values(
                near_duplicate_edges(fingerprints_df, distance, variants_per_pass),
                "src",
                "dst",
            )
            == expected
        )
    assert materialize_spy.call_count == 2**distance
    edges = [(src % 2**64, dst % 2**64) for src, dst in expected]
    assert find_connected_components(fingerprints, edges) == reference_hamming_groups(
        fingerprints, distance
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
