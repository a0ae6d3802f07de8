"""Pipeline from raw documents to training batches: filter, deduplicate, mask, tokenize and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage without
truncating any text. Every stage accepts an empty DataFrame, and all but the last preserve the
columns of `docs`. The last stage returns the token ids of the masked texts, so its output is
sufficient for training and is never joined back to the raw documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from transitloom.execution import new_scratch_path
from transitloom.llm import byte_pairs
from transitloom.llm.exact_dedup import DigestIndex
from transitloom.llm.packing import pack_token_ids
from transitloom.llm.personal_data import mask_personal_data
from transitloom.llm.quality_rules import drop_low_quality
from transitloom.llm.queries import RANK_FILE, read_documents, tokenizer_file
from transitloom.llm.simhash import drop_near_duplicates
from transitloom.llm.stages import run_stages


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate.

    The rules depend only on the text, so null ids and duplicate rows get no special handling.
    """
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null texts are treated as empty, null ids rank lowest, and identical rows collapse to one.
    """
    return DigestIndex(spark, new_scratch_path(spark, "digests")).keep_new(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts linked by a SimHash Hamming distance <= 3 and keep each cluster's lowest id.

    Null and blank texts form one cluster, null ids sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and secrets, and recompute `n_chars`. All rows and null texts are preserved."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with `token_ids` and batch position.

    The vocabulary is read from `$TOKENIZER_DIR`. Null or empty texts get no token ids and a null
    batch position.
    """
    vocabulary = byte_pairs.Vocabulary.from_rank_file(tokenizer_file(RANK_FILE))
    return pack_token_ids(byte_pairs.encode(docs, vocabulary))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("pii", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing after each stage.

    If `work_dir` is given, the output persists there after the session ends, and an interrupted
    run resumes after its last completed stage.
    """
    checkpoint_dir = work_dir or new_scratch_path(spark, "pipeline")
    return run_stages(STAGES, read_documents(spark, sf_dir), sf_dir, checkpoint_dir)
