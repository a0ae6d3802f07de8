"""Brute-force hard negative mining: score every anchor against every row using Python integers."""

import math
from operator import mul


def reference_triplets(
    rows: list[tuple], every: int, max_positives: int = 5, max_negatives: int = 10
) -> list:
    """Mine triplets from `(vec_id, embedding, label)` rows; IDs divisible by `every` are anchors."""
    valid_rows = sorted(
        (vec_id, label, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding, label in rows
        if None not in (vec_id, embedding, label)
        and all(x is not None and math.isfinite(x) for x in embedding)
    )
    rows_by_id = {vec_id: rest for vec_id, *rest in valid_rows}
    triplets = []
    for anchor_id, (anchor_label, anchor_vector) in rows_by_id.items():
        if anchor_id % every:
            continue
        scores = {
            vec_id: sum(map(mul, anchor_vector, vector))
            for vec_id, (_, vector) in rows_by_id.items()
        }
        ranked_ids = sorted(rows_by_id, key=lambda vec_id: (-scores[vec_id], vec_id))
        positive_ids = [
            vec_id
            for vec_id in ranked_ids
            if rows_by_id[vec_id][0] == anchor_label and vec_id != anchor_id
        ]
        negative_ids = [
            vec_id for vec_id in ranked_ids if rows_by_id[vec_id][0] != anchor_label
        ]
        for positive_id in positive_ids[:max_positives]:
            low, high = 30 * scores[positive_id], 90 * scores[positive_id]
            hard_negative_ids = [
                vec_id for vec_id in negative_ids if low <= 100 * scores[vec_id] <= high
            ]
            triplets += [
                {
                    "anchor_id": anchor_id,
                    "positive_id": positive_id,
                    "rank": rank,
                    "negative_id": negative_id,
                }
                | {
                    "positive_score": scores[positive_id],
                    "negative_score": scores[negative_id],
                }
                for rank, negative_id in enumerate(hard_negative_ids[:max_negatives], 1)
            ]
    return triplets
