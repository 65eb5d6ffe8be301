"""Remove passages duplicated anywhere in a corpus, using Aho-Corasick matching.

1. *Find candidates.* A window's anchor is its minimizer, the word n-gram with the lowest hash, so equal
   windows have equal anchors. Consecutive windows sharing an anchor form a segment. Only segment hashes
   (the ``stretch`` column) are shuffled, not their text. A segment with a unique anchor has no duplicates.
2. *Confirm.* For each distinct candidate segment, the text of at most two occurrences is fetched. These
   excerpts are grouped by anchor and their windows are compared exactly to find the duplicate passages.
   A skewed anchor is salted into partitions, across which only distinct windows are then compared.
3. *Locate.* Each passage is joined to the documents that may contain it. Each batch of documents
   compiles its own shard of the passages into an automaton and scans its documents in full.

Each document is therefore scanned by one small automaton, regardless of corpus size. Occurrences are only
counted and joined, never collected into a group, so a passage can appear in any fraction of the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from forgepulse.llm.batches import (
    rows_to_batches,
    map_batches,
    sizes_to_offsets,
    iter_rows,
    run_starts,
    slice_bounds,
    split_batches,
    with_computed_columns,
)
from forgepulse.llm.tables import checkpoint_step
from forgepulse.llm.words import Words, hash_words
from forgepulse.operators.joins import lookup_join
from forgepulse.sources.scratch import ScratchFolder

_ANCHOR_WORDS = 8
_AUTOMATON_WORDS = 200_000
# The automaton scans a node's children linearly, so encode each word as two characters, the first from a small alphabet.
_LEADS = 64

_SEGMENT_KEYS = ["anchor", "stretch"]
_SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "stretch": pa.int64(),
        "content": pa.int64(),
        "start": pa.int32(),
        "size": pa.int32(),
    }
)
_PASSAGE_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "stretch": pa.int64(),
        "passage": pa.binary(),
        "confirmed": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept_text": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, max_variants: int = 1024
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position, in any document.

    Words are split on ASCII whitespace and compared without normalisation. Adds ``n_words``; ``spans``,
    the half-open ranges of removed words; ``n_removed``; and ``kept_text``, the remaining words joined
    by single spaces. All occurrences are removed, including the first, and duplicates are detected on
    the original input. Duplicate rows count as separate occurrences. A null text has no words and
    produces an empty ``kept_text``.

    ``max_variants`` is an approximate limit on the number of distinct segments compared at once. It
    does not affect the result.
    """
    if min(window, max_variants) < 1:
        raise ValueError("window and max_variants must be at least 1")
    rows = docs.select(struct("*").alias("row"), xxhash64("text").alias("content"))
    passages = _passages_by_content(
        rows.select("content", "row.text"), window, max_variants
    )
    cleaned = with_computed_columns(
        lookup_join(rows, passages, "content", "left"),
        lambda: _remove_passages,
        _RESULT_SCHEMA,
        col("row.text"),
        col("passages"),
    )
    cleaned = cleaned.withColumns(
        {
            "row": col("row").dropFields(*_RESULT_SCHEMA.names),
            "kept_text": col("kept_text").cast("string"),
        }
    )
    return cleaned.select("row.*", *_RESULT_SCHEMA.names)


def _passages_by_content(texts: DataFrame, window: int, max_variants: int) -> DataFrame:
    """Return the confirmed duplicate ``passages`` in each text's segments, keyed by content hash."""
    with ScratchFolder(texts.sparkSession) as scratch:
        segments = checkpoint_step(
            map_batches(texts, partial(_split_into_segments, window), _SEGMENT_SCHEMA),
            scratch,
        )
        shared_anchors = (
            segments.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
        )
        candidates = checkpoint_step(
            lookup_join(segments, shared_anchors, "anchor", "left_semi"), scratch
        )
        excerpts = checkpoint_step(
            _extract_excerpts(texts, candidates, max_variants), scratch
        )
        passages = _confirm_across_partitions(
            checkpoint_step(_confirm_within_partitions(excerpts, window), scratch)
        )
        content_segments = candidates.select(*_SEGMENT_KEYS, "content").distinct()
        content_passages = lookup_join(content_segments, passages, _SEGMENT_KEYS)
        return checkpoint_step(
            content_passages.groupBy("content").agg(
                collect_list("passage").alias("passages")
            )
        )


def _split_into_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_words = min(_ANCHOR_WORDS, window)
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        window_starts = np.flatnonzero(words.remaining() >= window)
        if not len(window_starts):
            continue
        *_, ngram_hashes = words.run_hashes(anchor_words)
        anchor_positions = _leftmost_minima(ngram_hashes, window - anchor_words + 1)[
            window_starts
        ]
        run_offsets = run_starts(anchor_positions)
        first_words = window_starts[run_offsets]
        last_words = (
            window_starts[np.append(run_offsets[1:], len(window_starts)) - 1]
            + window
            - 1
        )
        spans = map(
            slice, words.cuts[first_words].tolist(), words.cuts[last_words + 1].tolist()
        )
        columns = [
            ngram_hashes[anchor_positions[run_offsets]].view(np.int64),
            hash_words([words.spaced[span] for span in spans]).view(np.int64),
            batch["content"].take(words.owners()[first_words]),
            words.starts[first_words],
            words.stops(last_words) - words.starts[first_words],
        ]
        yield pa.record_batch(columns, schema=_SEGMENT_SCHEMA)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).view(np.int64)


def _extract_excerpts(
    texts: DataFrame, candidates: DataFrame, max_variants: int
) -> DataFrame:
    """Extract the text at the first and last location of each distinct segment. Identical texts share
    locations, so a segment's only location gets a ``weight`` of 2 if it occurs more than once.
    """
    location = struct("content", "start", "size")
    variants = candidates.groupBy(*_SEGMENT_KEYS).agg(
        least(count("*"), lit(2)).alias("occurrences"),
        array_distinct(array(F.min(location), F.max(location))).alias("places"),
    )
    skewed_anchors = (
        variants.groupBy("anchor")
        .agg(ceil(count("*") / max_variants).alias("parts"))
        .filter("parts > 1")
    )
    samples = lookup_join(variants, skewed_anchors, "anchor", "left").select(
        *_SEGMENT_KEYS,
        pmod("stretch", "parts").alias("part"),
        (col("occurrences") / size("places")).cast("int").alias("weight"),
        inline("places"),
    )
    sample_list = collect_list(
        struct(*_SEGMENT_KEYS, "part", "weight", "start", "size")
    ).alias("wanted")
    distinct_texts = texts.groupBy("content").agg(
        explode(collect_set("text")).alias("text")
    )
    sources = distinct_texts.join(
        samples.groupBy("content").agg(sample_list), "content"
    )

    def with_excerpt(sample: Column) -> Column:
        text = col("text").cast("binary").substr(sample["start"] + 1, sample["size"])
        return sample.dropFields("start", "size").withField("excerpt", text)

    return sources.select(inline(transform("wanted", with_excerpt)))


def _confirm_within_partitions(excerpts: DataFrame, window: int) -> DataFrame:
    def confirm_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (anchor, salt), group in groupby(iter_rows(batches), itemgetter(0, 1)):
            weights: Counter = Counter()
            for _, _, segment_hash, weight, excerpt in group:
                text = b" ".join(excerpt.split())
                # Texts with colliding content hashes are also sliced at each other's offsets, so verify the excerpt.
                if xxhash.xxh3_64_intdigest(text + b" ") == segment_hash % 2**64:
                    weights[segment_hash, text] += weight
            yield from (
                (anchor, *result)
                for result in _find_repeated_runs(
                    weights, window, is_whole=salt is None
                )
            )

    partition_keys = ["anchor", "part"]
    partitioned = (
        excerpts.select(*partition_keys, "stretch", "weight", "excerpt")
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
    )
    return map_batches(
        partitioned,
        lambda batches: rows_to_batches(
            confirm_passages(batches), _PASSAGE_SCHEMA, "passage"
        ),
        _PASSAGE_SCHEMA,
    )


def _find_repeated_runs(
    weights: Counter, window: int, is_whole: bool
) -> Iterator[tuple[int | None, bytes, bool]]:
    """Yield the maximal runs of duplicate windows in each (segment hash, text) as confirmed passages.

    If ``is_whole`` is false, ``weights`` covers only some of the anchor's segments. Each distinct window
    is then also yielded as unconfirmed, with its segment hash if it is still unmatched.
    """
    yield from ((*variant, True) for variant, weight in weights.items() if weight > 1)
    singletons = [variant for variant, weight in weights.items() if weight == 1]
    if is_whole and not singletons:
        return
    spans_by_text = {text: _window_spans(text, window) for _, text in weights}
    counts = Counter(
        text[span] for text, spans in spans_by_text.items() for span in spans
    )
    unmatched = {}
    for segment_hash, text in singletons:
        for is_duplicate, run in groupby(
            spans_by_text[text], lambda span: counts[text[span]] > 1
        ):
            if is_duplicate:
                run = list(run)
                yield segment_hash, text[run[0].start : run[-1].stop], True
            elif not is_whole:
                unmatched.update((text[span], segment_hash) for span in run)
    if not is_whole:
        yield from ((unmatched.get(text), text, False) for text in counts)


def _window_spans(text: bytes, window: int) -> list[slice]:
    offsets = list(accumulate((len(word) + 1 for word in text.split()), initial=0))
    return [slice(start, stop - 1) for start, stop in zip(offsets, offsets[window:])]


def _confirm_across_partitions(passages: DataFrame) -> DataFrame:
    unconfirmed = passages.filter(~col("confirmed"))
    join_keys = ["anchor", "passage"]
    duplicates = unconfirmed.groupBy(*join_keys).count().filter(col("count") > 1)
    matched = lookup_join(
        unconfirmed.filter(isnotnull("stretch")), duplicates, join_keys, "left_semi"
    )
    return passages.filter("confirmed").union(matched)


def _remove_passages(texts: pa.Array, passages: pa.ListArray) -> list:
    words = Words.of(texts)
    covered = _mark_covered_words(words, Words.of(pc.unique(passages.flatten())))
    word_sizes = np.diff(words.cuts)
    kept_bytes = np.frombuffer(words.spaced, np.uint8)[
        np.repeat(~covered, word_sizes)
    ].tobytes()
    offsets = sizes_to_offsets(word_sizes * ~covered)[words.bounds].tolist()
    kept_texts = [
        kept_bytes[start:stop][:-1] for start, stop in zip(offsets, offsets[1:])
    ]
    return [
        words.counts(),
        np.diff(sizes_to_offsets(covered)[words.bounds]),
        _covered_spans(covered, words.bounds),
        kept_texts,
    ]


def _mark_covered_words(words: Words, passages: Words) -> np.ndarray:
    """Return a boolean mask of the words covered by any occurrence of a passage."""
    word_ids = (
        pa.concat_arrays([passages.as_array(), words.as_array()])
        .dictionary_encode()
        .indices.to_numpy()
    )
    passage_word_ids = word_ids[: len(passages)]
    text_word_ids = word_ids[len(passages) :]
    bounds = words.bounds.tolist()
    covered = np.zeros(len(words), bool)
    for shard in slice_bounds(passages.counts(), _AUTOMATON_WORDS):
        offsets = passages.bounds[shard.start : shard.stop + 1]
        shard_word_ids = passage_word_ids[offsets[0] : offsets[-1]]
        in_shard = np.bincount(shard_word_ids, minlength=word_ids.max() + 1) > 0
        symbols = np.cumsum(in_shard) * in_shard
        automaton = _build_automaton(
            _symbols_to_string(symbols[shard_word_ids]), (offsets - offsets[0]).tolist()
        )
        encoded_texts = _symbols_to_string(symbols[text_word_ids])
        for start, stop in zip(bounds, bounds[1:]):
            for last_char_index, length in automaton.iter(
                encoded_texts[2 * start : 2 * stop]
            ):
                end = start + last_char_index // 2 + 1
                covered[end - length : end] = True
    return covered


def _symbols_to_string(symbols: np.ndarray) -> str:
    pairs = np.stack([symbols % _LEADS, symbols // _LEADS + _LEADS], axis=1) + 1
    return pairs.astype("<u4").tobytes().decode("utf-32-le")


def _build_automaton(
    encoded_passages: str, offsets: list[int]
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for start, stop in zip(offsets, offsets[1:]):
        automaton.add_word(encoded_passages[2 * start : 2 * stop], stop - start)
    automaton.make_automaton()
    return automaton


def _covered_spans(covered: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return each text's spans of covered words. An uncovered sentinel between texts keeps their spans separate."""
    text_starts = bounds + np.arange(len(bounds))
    transitions = np.flatnonzero(np.diff(np.insert(covered, bounds, False)))
    offsets = np.searchsorted(transitions[::2], text_starts)
    shifts = np.repeat(text_starts[:-1], np.diff(offsets))
    ranges = pa.StructArray.from_arrays(
        [transitions[::2] - shifts, transitions[1::2] - shifts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(offsets, ranges)
