"""Train a distributed n-gram model on a corpus and score that corpus, without pruning or collecting the model.

Texts are packed into blocks of token ids. For each n-gram length, every block sends its distinct n-gram
hashes and local training counts to hash-partitioned shards, which aggregate them and return the global
counts. Each block then builds the reachable part of the backoff automaton and uses it to score its
texts. An n-gram is sent once per block regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from forgepulse.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Ngrams,
    Smoothing,
    unigram_probabilities,
)
from forgepulse.llm.batches import (
    map_batches,
    sizes_to_offsets,
    run_starts,
    split_batches,
)
from forgepulse.llm.tables import checkpoint_step
from forgepulse.llm.words import Words, hash_words

_BYTES_PER_TOKEN = 6
_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "held_out": pa.list_(pa.bool_()),
        "vocabulary": pa.binary(),
        "stream": pa.binary(),
        "tokens": pa.int64(),
    }
)
_COUNT_REQUEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int32()),
    }
)
_COUNT_RESPONSE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int64(),
        "counts": pa.list_(pa.int64()),
        "shard_total": pa.int64(),
        "shard_distinct": pa.int64(),
    }
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Train on rows where ``held_out`` is false, then score all rows.

    Text is split on ASCII whitespace, ASCII letters are lower-cased, and an end token is appended, so
    null or empty text has one token. Returns only ``doc_id``, ``held_out`` (null becomes true),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's log10 probability
    under the unigram model (``base_score``) and the full model (``score``). Duplicate rows are counted
    separately. Both scores are 0 if there are no training rows. N-grams are identified by 64-bit hashes.

    Each Python worker needs roughly 40 times ``block_bytes`` of memory. Larger blocks reduce shuffle volume.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)).alias("held_out"),
        "text",
    )
    packed = map_batches(texts, partial(_pack_blocks, block_bytes), _BLOCK_SCHEMA)
    blocks = checkpoint_step(packed.withColumn("block", monotonically_increasing_id()))
    num_tokens = blocks.agg(F.sum("tokens")).first()[0] or 1
    num_shards = math.ceil(num_tokens * _BYTES_PER_TOKEN / block_bytes)
    responses = [
        checkpoint_step(_total_counts(blocks, length, num_shards))
        for length in range(1, order + 1)
    ]
    train_tokens, vocab_size = (
        responses[0].agg(F.sum("shard_total"), F.sum("shard_distinct")).first()
    )

    def score_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(
            block, totals, order, num_shards, smoothing, train_tokens, vocab_size
        )

    counts = reduce(DataFrame.union, responses).select(
        "block", "length", "shard", "counts"
    )
    cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    return cogrouped.applyInArrow(score_block, from_arrow_schema(_SCORE_SCHEMA))


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, block_bytes):
        words = Words.of(batch["text"], lower=True)
        vocabulary, token_ids = words.numbered()
        stream = np.insert(token_ids + 1, words.bounds, END_TOKEN).astype("<i4")
        # Byte-shuffle the token ids: grouping bytes by significance greatly improves compression.
        byte_planes = stream.view(np.uint8).reshape(-1, 4).T.tobytes()
        row = {
            "doc_ids": batch["doc_id"].to_pylist(),
            "held_out": batch["held_out"].to_pylist(),
            "vocabulary": zstandard.compress(b"".join(vocabulary.to_pylist()), 1),
            "stream": zstandard.compress(byte_planes, 1),
            "tokens": len(stream) - 1,
        }
        yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)


class _Block:
    """A decoded row of the block table, with its n-grams up to ``order``."""

    def __init__(self, row: dict, order: int) -> None:
        byte_planes = np.frombuffer(
            zstandard.decompress(row["stream"]), np.uint8
        ).reshape(4, -1)
        self.stream = np.ascontiguousarray(byte_planes.T).view("<i4")[:, 0]
        self.text_tokens = np.diff(np.flatnonzero(self.stream == END_TOKEN))
        self.ngrams = Ngrams(self.stream, order)
        self._keys = self.ngrams.hashes(
            hash_words([b"", *zstandard.decompress(row["vocabulary"]).split()])
        )

    def by_shard(
        self, length: int, num_shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (index within level, key, shard id) arrays for n-grams of ``length``, in request order (by shard)."""
        keys = self._keys[self.ngrams.levels[length]]
        shard_ids = (keys % np.uint64(num_shards)).astype(
            np.min_scalar_type(num_shards)
        )
        sort_indices = np.argsort(shard_ids, kind="stable")
        return sort_indices, keys[sort_indices].view(np.int64), shard_ids[sort_indices]


def _total_counts(blocks: DataFrame, length: int, num_shards: int) -> DataFrame:
    requests = map_batches(
        blocks,
        partial(_build_count_requests, length, num_shards),
        _COUNT_REQUEST_SCHEMA,
    )
    # Shards are equally sized, so round-robin assignment balances partitions better than hash partitioning.
    num_partitions = min(
        num_shards, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_shard = requests.repartitionById(num_partitions, "shard").groupBy("shard")
    responses = by_shard.applyInArrow(
        lambda group: _resolve_count_requests(group),
        from_arrow_schema(_COUNT_RESPONSE_SCHEMA),
    )
    return responses.withColumn("length", lit(length))


def _build_count_requests(
    length: int, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for scalar in batch.to_struct_array():
            row = scalar.as_py()
            block = _Block(row, length)
            train_mask = np.repeat(np.logical_not(row["held_out"]), block.text_tokens)
            counts = block.ngrams.longest_counts(np.flatnonzero(train_mask) + 1)
            sort_indices, keys, shard_ids = block.by_shard(length, num_shards)
            starts = run_starts(shard_ids)
            arrays = [
                pa.ListArray.from_arrays(np.append(starts, len(keys)), values)
                for values in (keys, counts[sort_indices])
            ]
            yield pa.record_batch(
                [shard_ids[starts], np.full(len(starts), row["block"]), *arrays],
                schema=_COUNT_REQUEST_SCHEMA,
            )


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    """Replace each block's local counts with global counts. Shard statistics are set on the first row only."""
    keys, counts = (
        pc.list_flatten(requests[name]).to_numpy() for name in ("keys", "counts")
    )
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, inverse, counts.astype(np.int64))
    global_counts = pa.ListArray.from_arrays(
        sizes_to_offsets(pc.list_value_length(requests["keys"]).to_numpy()),
        totals[inverse],
    )
    is_first = np.arange(len(requests)) == 0
    shard_stats = [is_first * totals.sum(), is_first * np.count_nonzero(totals)]
    return pa.table(
        [requests["shard"], requests["block"], global_counts, *shard_stats],
        schema=_COUNT_RESPONSE_SCHEMA,
    )


def _score_block(
    rows: pa.Table,
    responses: pa.Table,
    order: int,
    num_shards: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    (row,) = rows.to_pylist()
    block = _Block(row, order)
    levels = block.ngrams.levels
    request_indices = np.concatenate(
        [
            block.by_shard(n, num_shards)[0] + levels[n].start
            for n in range(1, order + 1)
        ]
    )
    counts = np.zeros(levels[-1].stop, np.int64)
    sorted_responses = responses.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )
    counts[request_indices] = pc.list_flatten(sorted_responses["counts"]).to_numpy()

    unigram_probs = unigram_probabilities(counts[levels[1]], train_tokens, vocab_size)
    log_probs = BackoffAutomaton(
        block.ngrams, counts, unigram_probs, smoothing
    ).log_probabilities(block.stream)
    tokens = block.stream[1:]
    sum_by_doc = partial(
        np.add.reduceat, indices=sizes_to_offsets(block.text_tokens)[:-1]
    )
    columns = [
        row["doc_ids"],
        row["held_out"],
        block.text_tokens,
        sum_by_doc(np.sign(counts[levels[1]])[tokens]),
        np.full(len(block.text_tokens), train_tokens),
        sum_by_doc(np.log10(unigram_probs)[tokens]),
        sum_by_doc(log_probs),
    ]
    return pa.table(columns, schema=_SCORE_SCHEMA)
