"""Test hard negative mining and multi-index search against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.triples import reference_triplets
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows
from transitloom.llm.cell_search import (
    HIGHEST,
    LOWEST,
    Shard,
    as_matrix,
    assign_cells,
    multi_sequence,
)
from transitloom.llm.hard_negatives import mine_hard_negatives
from transitloom.llm.multi_index import fit_codebook

CONFLICTING_COLUMNS = (
    "vector cell shard block windows window score rank query_id odd.name".split()
)


def mine_triplets(spark, rows: list[tuple], every: int, **options) -> list[dict]:
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    df = df.coalesce(2).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    return collect_rows(mine_hard_negatives(df, col("vec_id") % every == 0, **options))


def test_full_recall_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    expected = reference_triplets(rows, every=10)
    assert len(expected) > 2000
    assert_same_rows(mine_triplets(spark, rows, every=10), expected)


def test_edge_case_rows_ties_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    quantized = rng.integers(-2, 3, (200, 5)) / 256
    rows = [(n, vector.tolist(), n % 3) for n, vector in enumerate(quantized)]
    rows += [(n, quantized[1].tolist(), n % 2) for n in range(200, 300)]
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan")],
        [1.0, float("inf")],
        [float("-inf")],
    ]
    rows += [(300 + 5 * n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [1.0], 0),
        (400, [1.0], None),
        (405, [], 1),
        (410, [0.01], 1),
        (415, [1.0], 9),
    ]
    rows += [
        rows[5],
        (10, [0.02, 0.01], 2),
        (-5, [-0.001] * 5, 0),
        (2**63 - 1, [0.01] * 5, 0),
    ]
    # This anchor's only positive scores below 0, so its score window is empty.
    rows += [(420, [0.5], 8), (421, [-0.5], 8)]
    # These scores are too large to represent exactly as doubles.
    rows += [
        (425, [4e6 + 1 / 256], 7),
        (426, [4e6 + 3 / 256], 7),
        (427, [3e6 + 1 / 256], 6),
    ]
    actual = mine_triplets(
        spark, rows, every=5, centroids=3, sample_rows=20, shard_rows=25
    )
    assert_same_rows(actual, reference_triplets(rows, every=5))


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)]])
def test_no_rows_or_no_anchors(spark, rows):
    assert mine_triplets(spark, rows, every=5) == []


def test_multi_sequence_yields_each_cell_once_in_descending_bound_order():
    first, second = np.random.default_rng(1).normal(size=(2, 7))
    bounds, cells = zip(*multi_sequence(first, second[:4]))
    sums = (first[:, None] + second[:4]).ravel()
    assert list(cells) == np.argsort(-sums).tolist()
    assert np.allclose(bounds, sums[list(cells)])


def test_exact_search_prunes_most_rows_of_clustered_data():
    rng = np.random.default_rng(2)
    centroids = rng.normal(0, 60, (16, 32))
    vectors = rng.normal(centroids[rng.integers(16, size=8000)], 4).astype(int)
    labels = rng.integers(3, size=8000)
    ids = np.arange(8000)
    codebooks = tuple(fit_codebook(half[:500], 16) for half in np.hsplit(vectors, 2))
    columns = {"vec_id": ids, "label": labels, "vector": list(vectors)}
    shard = Shard(
        pa.table(columns | {"cell": assign_cells(vectors, codebooks)}), codebooks
    )

    lower = np.full((50, 1), LOWEST)
    upper = np.full((50, 1), HIGHEST)
    *_, neighbor_ids = shard.search(
        vectors[:50], labels[:50], lower, upper, same_label=False, k=10
    )
    scores = np.where(labels[:50, None] != labels, vectors[:50] @ vectors.T, -HIGHEST)
    assert (
        neighbor_ids.tolist()
        == np.argsort(-scores, kind="stable")[:, :10].ravel().tolist()
    )
    assert shard.scored < scores.size / 5


def test_int64_score_overflow_raises():
    with pytest.raises(ValueError, match="too long"):
        as_matrix(pa.array([[2**32]]), 2)
