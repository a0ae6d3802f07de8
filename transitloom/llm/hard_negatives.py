"""Hard negative mining of (anchor, positive, negative) triplets for contrastive training.

A negative that scores far below the positive gives no training signal, while one that scores about
as high is often mislabelled. Negatives are therefore selected from a score window relative to each
positive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    forall,
    isnotnull,
    lit,
    struct,
    transform,
)

from transitloom.execution import materialize
from transitloom.llm.cell_search import HIGHEST, LOWEST
from transitloom.llm.multi_index import MultiIndex
from transitloom.operators.rows import keep_max_by_key, collect_sorted_structs


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id`, `label` and `vector` for valid rows, quantizing x to floor(scale * x)."""
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    valid_vectors = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite
    ).select(
        col("vec_id").cast("bigint"),
        col("label").cast("bigint"),
        transform(components, lambda x: floor(scale * x)).alias("vector"),
    )
    return keep_max_by_key(valid_vectors, ["vec_id"], ["label", "vector"])


def _score_window(low: Column, high: Column) -> Column:
    return struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))


def _find_positives(index: MultiIndex, anchors: DataFrame, k: int) -> DataFrame:
    """Find each anchor's top k same-label rows, excluding itself, and index them by `window`."""
    queries = anchors.withColumn(
        "windows", array(_score_window(lit(LOWEST), lit(HIGHEST)))
    )
    row_number = F.row_number().over(
        Window.partitionBy("query_id", "window").orderBy("rank")
    )
    return (
        index.search(queries, k + 1, same_label=True)
        .filter(col("vec_id") != col("query_id"))
        .select("query_id", row_number - 1, "vec_id", "score")
        .toDF("query_id", "window", "positive_id", "positive_score")
        .filter(col("window") < k)
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    percent_window: tuple[int, int] = (30, 90),
    scale: int = 256,
    **index_options: int,
) -> DataFrame:
    """Find the top `num_negatives` negatives for each of an anchor's top `num_positives` positives.

    Input rows have `vec_id`, `embedding` and an integer `label`; `is_anchor` may reference the id
    and label. Scores are exact inner products after `quantize_embeddings`. Positives are other rows
    with the anchor's label. Negatives have a different label and score within `percent_window` of
    the positive's score, inclusive. Rows are ranked by descending score; ties go to the smaller id.

    The output columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`,
    `positive_score` and `negative_score`. Rows with a null id, label or embedding, or a null or
    non-finite component, are dropped. Rows are deduplicated by id, keeping the greatest label and
    vector. Short and empty vectors are zero-padded. Anchors without a positive and positives with
    an empty score window produce no rows. `index_options` are passed to `MultiIndex`.
    """
    if num_positives < 1 or num_negatives < 1:
        raise ValueError("A triple needs a positive and a negative.")
    vectors = materialize(quantize_embeddings(embeddings, scale))
    index = MultiIndex(vectors, **index_options)
    anchors = vectors.filter(is_anchor).withColumnRenamed("vec_id", "query_id")
    positive_pairs = materialize(_find_positives(index, anchors, num_positives))

    def build_negative_window(pair: Column) -> Column:
        low, high = (
            pair["positive_score"].cast("decimal(19)") * p / 100 for p in percent_window
        )
        return _score_window(ceil(low), floor(high))

    score_windows = positive_pairs.groupBy("query_id").agg(
        transform(
            collect_sorted_structs("window", "positive_score"), build_negative_window
        ).alias("windows")
    )
    queries = materialize(anchors.join(score_windows, "query_id"))
    return (
        index.search(queries, num_negatives, same_label=False)
        .join(positive_pairs, ["query_id", "window"])
        .select(
            col("query_id").alias("anchor_id"),
            "positive_id",
            "rank",
            col("vec_id").alias("negative_id"),
            "positive_score",
            col("score").alias("negative_score"),
        )
    )
