"""Queries that run the corpus operators on a data directory's `documents` and `pages` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from transitloom.execution import new_scratch_path, repartition_if_underparallelized
from transitloom.llm import byte_pairs, warc
from transitloom.llm.capture_index import CaptureIndex
from transitloom.llm.exact_dedup import DigestIndex
from transitloom.llm.language import fit_language_model, identify_languages
from transitloom.llm.main_text import extract_main_text
from transitloom.llm.packing import pack_batches
from transitloom.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from transitloom.llm.quality_classifier import fit_quality_model, score_quality
from transitloom.llm.quality_rules import apply_quality_rules
from transitloom.llm.resampling import resample
from transitloom.llm.simhash import near_duplicate_groups
from transitloom.llm.token_counts import count_tokens

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = (
    Path(__file__).with_name("exact_duplicates.sql").read_text(encoding="utf-8")
)

# The same vocabulary in tiktoken rank format and `tokenizers` format.
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return repartition_if_underparallelized(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table from `data_dir`."""
    return repartition_if_underparallelized(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and index them, then look up each by URL and summarise its record."""
    pages = read_pages(spark, data_dir)
    archive_dir = new_scratch_path(spark, "crawl")
    index = CaptureIndex.build(
        warc.write_archives(pages, archive_dir), f"{archive_dir}/index"
    )
    return warc.resolve_revisits(warc.read_records(index.lookup(pages), archive_dir))


def length_bucketed_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document's token sequences to a length bucket, batch and slot."""
    path = tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    return pack_batches(
        count_tokens(read_documents(spark, data_dir), path), col("n_tokens")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication, using a new digest index."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    results_df = index.admit(read_documents(spark, data_dir))
    return results_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning digests of its token IDs and decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.from_rank_file(
        tokenizer_file(RANK_FILE, tokenizer_dir)
    )
    encoded_df = byte_pairs.encode(read_documents(spark, data_dir), vocabulary)
    ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    digests = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(ids_str, 256),
    }
    decoded_df = byte_pairs.decode(encoded_df.withColumns(digests), vocabulary)
    return decoded_df.select(
        "doc_id", *digests, sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on heuristic labels from the same corpus."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_pages(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% that aren't `held_out`.

    The split is based on a hash of `doc_id`, so documents with a null ID are held out.
    """
    docs = read_documents(spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, content share and `kept` flag."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results_df = apply_quality_rules(read_documents(spark, data_dir))
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight, score and rank (if sampled), with `benchmark` as target."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    resampled_df = resample(read_documents(spark, data_dir), target)
    return resampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    path = tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), path)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)
