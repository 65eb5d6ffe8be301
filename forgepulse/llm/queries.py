"""``query(spark, folder)`` entry points that run the operators on a corpus and report large values as digests.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``. Queries
expressible in plain SQL have a DuckDB reference in a ``*_SQL`` constant, which the tests compare against.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from forgepulse.llm import bpe, language_id, toxicity, warc
from forgepulse.llm.decontamination import find_contamination
from forgepulse.llm.exact_dedup import mark_duplicates
from forgepulse.llm.language_model import score_corpus
from forgepulse.llm.simhash import cluster_near_duplicates
from forgepulse.llm.substring_dedup import remove_duplicate_substrings
from forgepulse.llm.tables import checkpoint_step
from forgepulse.sources import snapshot
from forgepulse.sources.scratch import ScratchFolder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(snapshot.path(folder, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test membership in one fold of a deterministic split by ``doc_id``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or by a complete shorter benchmark item."""
    contamination = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark"), min_words=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item_id, words[i : i + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS i FROM split WHERE is_item AND len(words) > 0)
), ahead AS (
    SELECT id, i, list(word) OVER (PARTITION BY id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM (SELECT id, unnest(words) AS word, unnest(range(len(words))) AS i FROM split WHERE NOT is_item)
), runs AS (
    SELECT id, i, next_words[1 : unnest(range(1, len(next_words) + 1))] AS phrase FROM ahead
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(i, i + len(phrase))) AS word FROM runs JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its cluster at a maximum Hamming distance of 4."""
    clusters = cluster_near_duplicates(
        _read_texts(spark, folder), shingle_words=4, max_distance=4
    )
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels from training."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(2, 4)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return bpe.encode_and_decode(
        _read_texts(spark, folder), bpe.Tokenizer.load(RANK_FILE)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession,
    folder: str,
    captured_at: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    archive_dir = f"{ScratchFolder(spark).path}/archives"
    warc.write_archives(
        read_table(spark, folder, "pages"),
        archive_dir,
        captured_at,
        min_revisit_bytes=0,
    )
    output_columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    records = checkpoint_step(
        warc.read_archives(spark, archive_dir).select(
            *output_columns, "record_id", "refers_to_record"
        )
    )
    return warc.resolve_revisits(records).select(*output_columns, "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences that repeat in the corpus, and return word counts and a digest of each cleaned text."""
    cleaned = remove_duplicate_substrings(_read_texts(spark, folder), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, i, word, width = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs FROM windows
), kept AS (
    SELECT * FROM judged QUALIFY NOT bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING)
), joined AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN joined USING (doc_id)
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    docs = _read_texts(spark, folder).withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    return mark_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and trigram models trained on 90% of the corpus."""
    return score_corpus(_read_texts(spark, folder), held_out=in_fold(0, 10), order=3)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions = language_id.identify_languages(
        docs.select("doc_id", "text"), language_id.fit_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
