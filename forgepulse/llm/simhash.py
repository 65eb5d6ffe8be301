"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from forgepulse.llm.batches import with_computed_columns
from forgepulse.llm.pigeonring import find_spanning_edges
from forgepulse.llm.tables import checkpoint_step, row_key
from forgepulse.llm.words import Words
from forgepulse.operators.graph import connected_components
from forgepulse.operators.joins import lookup_join
from forgepulse.sources.scratch import ScratchFolder

_SEED = 42
_FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add the 64-bit ``fingerprint``: a bit is set if it is set in the XXH64 of over half the shingles.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Shingles are weighted by
    frequency. A text shorter than ``shingle_words`` is a single shingle, and a text without words
    has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return with_computed_columns(
        docs,
        lambda: partial(_compute_fingerprints, shingle_words),
        _FINGERPRINT_SCHEMA,
        col("text"),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and is null only if all of its ids are null.
    """
    fingerprints = checkpoint_step(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    min_labels = _min_label_per_component(
        fingerprints, "doc_id", max_distance, bucket_rows
    )
    return lookup_join(
        fingerprints,
        min_labels.withColumnRenamed("least", "component_id"),
        "fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each near-duplicate cluster, unchanged.

    Null ids sort last, and ties are broken by row hash.
    """
    keyed = docs.select(row_key(docs).alias("key"), struct("*").alias("row"))
    fingerprints = checkpoint_step(
        with_fingerprints(keyed.select("key", "row.text"), shingle_words).drop("text")
    )
    keys_to_keep = (
        _min_label_per_component(fingerprints, "key", max_distance, bucket_rows)
        .select(col("least").alias("key"))
        .distinct()
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def _min_label_per_component(
    fingerprints: DataFrame, label_col: str, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum label in its connected component as ``least``.

    Identical fingerprints are collapsed into one node before the graph is built.
    """
    with ScratchFolder(fingerprints.sparkSession) as scratch:
        nodes = checkpoint_step(
            fingerprints.groupBy("fingerprint").agg(F.min(label_col).alias("own")),
            scratch,
        )
        edges = find_spanning_edges(
            nodes.select("fingerprint"), max_distance, bucket_rows, scratch
        )
        components = connected_components(edges, "fingerprint", "other")
        members = checkpoint_step(
            components.withColumnRenamed("node", "fingerprint").join(
                nodes, "fingerprint"
            ),
            scratch,
        )
        min_labels = members.groupBy("component").agg(F.min("own").alias("least"))
        member_labels = lookup_join(members, min_labels, "component").select(
            "fingerprint", "least"
        )
        all_nodes = nodes.join(member_labels, "fingerprint", "left")
        return checkpoint_step(
            all_nodes.select("fingerprint", coalesce("least", "own").alias("least"))
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts, lower=True)
    text_indices = words.owners()
    widths = np.minimum(words.counts(), shingle_words)[text_indices]
    starts = np.flatnonzero(words.remaining() >= widths)
    spans = map(
        slice,
        words.cuts[starts].tolist(),
        (words.cuts[starts + widths[starts]] - 1).tolist(),
    )
    shingles = map(words.spaced.__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
    )
    return [_majority_bits(hashes, text_indices[starts], len(texts))]


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using byte histograms to count eight bits at once."""
    totals = np.bincount(text_indices, minlength=n_texts)
    bin_offsets = text_indices * 256
    result = np.empty((n_texts, 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        votes = (
            np.bincount(bin_offsets + values, minlength=n_texts * 256).reshape(
                n_texts, 256
            )
            @ _BITS_OF_BYTE
        )
        result[:, byte_index] = np.packbits(2 * votes > totals[:, None], axis=1)[:, 0]
    return result.view(np.int64)[:, 0]
