"""Corpus preprocessing pipeline: language filtering, exact and near-duplicate removal, benchmark
decontamination and tokenisation.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory. All stages except
the last return documents, and each output is checkpointed before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from forgepulse.llm import bpe, language_id
from forgepulse.llm.decontamination import decontaminate
from forgepulse.llm.exact_dedup import drop_exact_duplicates
from forgepulse.llm.queries import RANK_FILE, read_table
from forgepulse.llm.simhash import drop_near_duplicates
from forgepulse.llm.tables import checkpoint_step
from forgepulse.sources.scratch import ScratchFolder, job


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop texts with no letters or no matching profile."""
    return language_id.filter_by_language_score(docs, language_id.fit_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, drop mostly contaminated documents and recompute ``n_chars`` for changed texts."""
    packed = docs.select("doc_id", "text", struct("*").alias("before"))
    cleaned = decontaminate(
        packed, read_table(spark, sf_dir, "benchmark"), min_words=10
    )
    original_doc = col("before")
    updated_doc = original_doc.withField("text", col("text")).withField(
        "n_chars", length("text").cast("long")
    )
    output_doc = when(col("text") != original_doc["text"], updated_doc).otherwise(
        original_doc
    )
    return cleaned.select(output_doc.alias("after")).select("after.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids and flag whether decoding round-trips. Null text yields no tokens."""
    tokenizer = bpe.Tokenizer.load(RANK_FILE)
    original_bytes = coalesce("text", lit("")).cast("binary")
    return bpe.encode_and_decode(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, releasing intermediate tables after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = ScratchFolder(spark)
    for _, stage in STAGES:
        with job():
            docs = checkpoint_step(stage(spark, docs, sf_dir), checkpoint_dir)
    return docs
