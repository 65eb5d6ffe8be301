"""Detect and remove benchmark contamination in a corpus.

Benchmark items and documents use the same normalisation: ASCII letters are lower-cased, and
non-alphanumeric ASCII characters are word delimiters. Each task scans its documents with a suffix
automaton built from the items, so matching does not shuffle the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from forgepulse.llm.batches import (
    columns_except,
    map_batches,
    split_batches,
    with_computed_columns,
)
from forgepulse.llm.bloom import BloomFilter
from forgepulse.llm.suffix_automaton import SuffixAutomaton
from forgepulse.llm.tables import checkpoint_step, row_key
from forgepulse.llm.words import ASCII_NON_ALPHANUMERIC, Words
from forgepulse.operators.joins import lookup_join
from forgepulse.sources.scratch import ScratchFolder

_BYTES_PER_WORD = 6
_HASH_SCHEMA = pa.schema({"hash": pa.int64()})
_CANDIDATE_SCHEMA = pa.schema({"suspect": pa.bool_()})
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "clean_text": pa.binary(),
    }
)
_MATCHES_TYPE = "array<struct<longest_match:long, item_ids:array<string>, spans:array<struct<start:long, stop:long>>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_item_share: float = 1.0,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Annotate each document with its matches against the benchmark items (item_id, text).

    A match must be at least ``min_words`` long or cover ``min_item_share`` of the item. Matching runs
    on the original text; the cleaned text is not rescanned. Adds these columns:

    - ``n_words``: the document's word count.
    - ``spans``: the merged, half-open word ranges covered by matches.
    - ``n_hit``: the number of words in those spans.
    - ``longest_match``: the length of the longest word sequence from any item that ends where a match ends.
    - ``item_ids``: the distinct matched item ids, sorted as strings.
    - ``clean_text``: the text with the spans removed and everything else preserved.

    Items with no words never match. Items with a null id can match but are omitted from ``item_ids``.

    The benchmark is split into shards of about ``shard_bytes``; each automaton needs roughly 150 times
    that much memory. With multiple shards, a Bloom filter of all item windows preselects candidate
    documents, so the corpus is read twice and joined once regardless of benchmark size.
    """
    if min_words < 1 or not 0 < min_item_share <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_item_share above 0 and at most 1"
        )
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    item_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(item_bytes / shard_bytes)
    thresholds = _MatchThresholds(min_words, min_item_share)

    def match_shard(rows: DataFrame, shard: int, earlier: Column) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        return with_computed_columns(
            rows,
            partial(_Matcher, shard_items, thresholds),
            _RESULT_SCHEMA,
            col("row.text"),
            earlier,
        )

    rows, prior_matches = docs.select(
        struct("*").alias("row"), row_key(docs).alias("key")
    ), lit(None).cast(_MATCHES_TYPE)
    if num_shards > 1:
        with ScratchFolder(docs.sparkSession) as scratch:
            candidates = checkpoint_step(
                _find_candidates(rows, items, item_bytes, thresholds), scratch
            )
            shard_matches = [
                checkpoint_step(
                    _select_matches(match_shard(candidates, shard, prior_matches)),
                    scratch,
                )
                for shard in range(1, num_shards)
            ]
            matches_by_key = (
                reduce(DataFrame.union, shard_matches)
                .groupBy("key")
                .agg(collect_set("finding").alias("earlier"))
            )
            rows, prior_matches = lookup_join(
                rows, checkpoint_step(matches_by_key), "key", "left"
            ), col("earlier")
    matched = match_shard(rows, 0, prior_matches)
    matched = matched.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "row.text")
    )
    return matched.withColumn(
        "row", col("row").dropFields(*_RESULT_SCHEMA.names)
    ).select("row.*", *_RESULT_SCHEMA.names)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.5, **match_options
) -> DataFrame:
    """Remove the spans detected by ``find_contamination``, preserving the input columns.

    A document is dropped if more than ``max_hit_share`` of its words are contaminated. Uncontaminated
    documents, including those with null or empty text, are returned unchanged.
    """
    packed = docs.select(
        "doc_id", "text", struct(*columns_except(docs, "text")).alias("others")
    )
    annotated = find_contamination(packed, benchmark, **match_options)
    filtered = annotated.filter(col("n_hit") <= max_hit_share * col("n_words"))
    return filtered.select("others.*", col("clean_text").alias("text")).select(
        *columns_except(docs)
    )


@dataclass(frozen=True)
class _MatchThresholds:
    min_words: int
    min_item_share: float

    def widths(self, items: Words) -> np.ndarray:
        """Return the number of consecutive words required to match each item."""
        return (
            np.ceil(np.round(self.min_item_share * items.counts(), 9))
            .clip(1, self.min_words)
            .astype(np.int64)
        )


def _normalise_words(texts: pa.Array) -> Words:
    return Words.of(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _find_candidates(
    rows: DataFrame, items: DataFrame, item_bytes: int, thresholds: _MatchThresholds
) -> DataFrame:
    """Return the keys and texts of rows that pass a Bloom filter of item windows. May include false positives."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _normalise_words(batch["text"])
            widths = thresholds.widths(words)[words.owners()]
            starts = np.flatnonzero(words.remaining() >= widths)
            for width, hashes in enumerate(words.run_hashes(thresholds.min_words), 1):
                yield pa.record_batch(
                    [hashes[starts[widths[starts] == width]].view(np.int64)],
                    schema=_HASH_SCHEMA,
                )

    bloom_filter = BloomFilter.of(
        map_batches(items, hash_windows, _HASH_SCHEMA),
        expected=item_bytes // _BYTES_PER_WORD,
    )

    def may_match(texts: pa.Array) -> list[np.ndarray]:
        words = _normalise_words(texts)
        starts = np.concatenate(
            [
                bloom_filter.candidates(hashes)
                for hashes in words.run_hashes(thresholds.min_words)
            ]
        )
        return [np.bincount(words.owners()[starts], minlength=len(texts)) > 0]

    texts = rows.select("key", struct("row.text").alias("row"))
    return with_computed_columns(
        texts, lambda: may_match, _CANDIDATE_SCHEMA, col("row.text")
    ).filter("suspect")


def _select_matches(matched: DataFrame) -> DataFrame:
    match_struct = struct("longest_match", "item_ids", "spans").alias("finding")
    return matched.filter(col("n_hit") > 0).select("key", match_struct)


class _DocumentMatches:
    """Accumulated benchmark matches for one document."""

    def __init__(self) -> None:
        self.longest_match = 0
        self.item_ids: set[str | None] = set()
        self.spans: list[tuple[int, int]] = []

    def add(self, start: int, stop: int, match_length: int) -> None:
        """Add a match, merging it with the last span if they overlap or touch. Matches must arrive in ``stop`` order."""
        self.longest_match = max(self.longest_match, match_length)
        if self.spans and start <= self.spans[-1][1]:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, stop))

    def include(self, earlier: dict) -> None:
        self.longest_match = max(self.longest_match, earlier["longest_match"])
        self.item_ids.update(earlier["item_ids"])
        self.spans += [(span["start"], span["stop"]) for span in earlier["spans"]]

    def merged_spans(self) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for start, stop in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
            else:
                merged.append((start, stop))
        return merged


class _Matcher:
    """Match batches of documents against the suffix automaton for one benchmark shard."""

    def __init__(self, items: pa.Table, thresholds: _MatchThresholds) -> None:
        words = _normalise_words(items["text"])
        self._vocabulary, symbols = words.numbered()
        sequences = [
            symbols[start:stop].tolist()
            for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        widths = thresholds.widths(words)
        self._narrowest = widths[words.counts() > 0].min(initial=thresholds.min_words)
        self._automaton = SuffixAutomaton(sequences, widths.tolist())
        self._item_ids = items["item_id"].to_pylist()

    def __call__(self, texts: pa.Array, earlier: pa.Array) -> list:
        words = _normalise_words(texts)
        matches_by_doc = self._stream(words)
        for matches, prior_matches in zip(matches_by_doc, earlier.to_pylist()):
            for shard_matches in prior_matches or ():
                matches.include(shard_matches)
        spans_by_doc = [matches.merged_spans() for matches in matches_by_doc]
        return [
            words.counts(),
            [sum(stop - start for start, stop in spans) for spans in spans_by_doc],
            [matches.longest_match for matches in matches_by_doc],
            [sorted(matches.item_ids - {None}) for matches in matches_by_doc],
            spans_by_doc,
            [
                _remove_spans(texts, words, doc_index, spans) if spans else None
                for doc_index, spans in enumerate(spans_by_doc)
            ],
        ]

    def _stream(self, words: Words) -> list[_DocumentMatches]:
        """Scan each document for matches.

        Out-of-vocabulary words reset the automaton, so in-vocabulary runs too short to match are skipped.
        """
        matches_by_doc = [_DocumentMatches() for _ in words.counts()]
        symbols = (
            pc.index_in(words.as_array(), self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.insert(symbols, words.bounds, -1)
        text_starts = words.bounds + np.arange(1, len(words.bounds) + 1)
        resets = np.flatnonzero(symbols < 0)
        candidate_runs = np.flatnonzero(np.diff(resets) > self._narrowest)
        starts = resets[candidate_runs] + 1
        stops = resets[candidate_runs + 1]
        doc_indices = np.searchsorted(text_starts, starts, side="right") - 1
        offsets = starts - text_starts[doc_indices]
        matched_windows = set()
        for start, stop, doc_index, offset in zip(
            *(values.tolist() for values in (starts, stops, doc_indices, offsets))
        ):
            for end, match_length, window in self._automaton.scan(
                symbols[start:stop].tolist()
            ):
                matches_by_doc[doc_index].add(
                    offset + end - window.width, offset + end, match_length
                )
                matched_windows.add((doc_index, window))
        for doc_index, window in matched_windows:
            matches_by_doc[doc_index].item_ids.update(
                self._item_ids[item] for item in self._automaton.items_with(window)
            )
        return matches_by_doc


def _remove_spans(
    texts: pa.Array, words: Words, doc_index: int, spans: list[tuple[int, int]]
) -> bytes:
    text = texts[doc_index].as_buffer().to_pybytes()
    span_starts, span_stops = np.array(spans).T + words.bounds[doc_index]
    clean_starts = [0, *words.stops(span_stops - 1)]
    clean_stops = [*words.starts[span_starts], len(text)]
    return b"".join(text[start:stop] for start, stop in zip(clean_starts, clean_stops))
