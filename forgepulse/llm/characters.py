"""Extract character n-grams from batches of texts as 48-bit hashes.

Texts are lowercased and split into words, defined as runs of letters and combining marks.
Each word is padded with a space on both sides, and n-grams never span multiple words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from forgepulse.llm.batches import sizes_to_offsets, run_starts
from forgepulse.llm.words import text_bytes

GRAM_BITS = 48
_GRAM_MASK = (1 << GRAM_BITS) - 1
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_SPACE = ord(" ")
_CHUNK_CHARACTERS = 1 << 16
_MAX_PENDING_COUNTS = 1 << 20


class NgramCounter:
    """Counts character n-grams of the given orders."""

    def __init__(self, orders: range) -> None:
        self._orders = orders
        self._seen = np.zeros(sys.maxunicode + 1, bool)
        self._is_letter = np.zeros_like(self._seen)
        self._in_word = np.zeros_like(self._seen)

    def count(
        self,
        texts: pa.Array,
        group_ids: np.ndarray | None = None,
        among: NgramSet | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, n-gram hashes and counts, sorted by text and hash. Texts without letters are skipped.

        ``group_ids`` aggregates counts by group instead of by text; ``among`` restricts them to the given n-grams.
        """
        codepoints, text_ids = self._word_characters(texts)
        text_ids = (
            text_ids
            if group_ids is None
            else group_ids.astype(text_ids.dtype)[text_ids]
        )
        keys, counts = sum_counts_by_key(
            np.unique(chunk, return_counts=True)
            for chunk in self._keys(codepoints, text_ids, among)
        )
        return keys >> GRAM_BITS, keys & _GRAM_MASK, counts

    def _word_characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = [
            f" {text.decode(errors='replace').lower()} " for text in text_bytes(texts)
        ]
        codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        for code in set(codepoints[~self._seen.take(codepoints)].tolist()):
            category = unicodedata.category(chr(code))[0]
            self._seen[code], self._is_letter[code], self._in_word[code] = (
                True,
                category == "L",
                category in "LM",
            )
        sizes = [len(text) for text in padded]
        has_letter = np.logical_or.reduceat(
            self._is_letter.take(codepoints), sizes_to_offsets(sizes)[:-1]
        )
        in_word = self._in_word.take(codepoints) & np.repeat(has_letter, sizes)
        return np.where(in_word, codepoints, _SPACE), np.repeat(
            np.arange(len(sizes), dtype=np.int16), sizes
        )

    def _keys(
        self, codepoints: np.ndarray, text_ids: np.ndarray, among: NgramSet | None
    ) -> Iterator[np.ndarray]:
        """Yield bounded chunks of keys, each packing an occurrence's text or group ID with its n-gram hash."""
        max_order = self._orders[-1]
        codepoints = np.pad(codepoints, (0, max_order), constant_values=_SPACE)
        for start in range(0, len(text_ids), _CHUNK_CHARACTERS):
            high_bits = (
                text_ids[start : start + _CHUNK_CHARACTERS].astype(np.int64)
                << GRAM_BITS
            )
            size = len(high_bits)
            chunk = codepoints[start : start + size + max_order].astype(np.uint64)
            in_word = chunk != _SPACE
            hashes = np.zeros(size, np.uint64)
            is_valid = in_word[:size]
            keys = []
            for order in range(1, max_order + 1):
                hashes ^= chunk[order - 1 : order - 1 + size]
                hashes *= _MULTIPLIER
                if order == 2:
                    is_valid = is_valid | in_word[1 : size + 1]
                elif order > 2:
                    is_valid = is_valid & in_word[order - 2 : order - 2 + size]
                if order in self._orders:
                    ngrams = (hashes >> np.uint64(64 - GRAM_BITS)).view(np.int64)
                    indices = np.flatnonzero(
                        is_valid if among is None else is_valid & among.holds(ngrams)
                    )
                    keys.append(high_bits.take(indices) | ngrams.take(indices))
            yield np.concatenate(keys)


class NgramSet:
    """A sorted set of n-gram hashes with a bitmap prefilter that rejects most non-members without a binary search."""

    _BITMAP_MASK = (1 << 20) - 1

    def __init__(self, ngrams: np.ndarray) -> None:
        self._grams = ngrams
        self._bitmap = np.zeros(self._BITMAP_MASK + 1, bool)
        self._bitmap[ngrams & self._BITMAP_MASK] = True

    def holds(self, ngrams: np.ndarray) -> np.ndarray:
        is_member = self._bitmap.take(ngrams & self._BITMAP_MASK)
        candidates = ngrams[is_member]
        is_member[is_member] = (
            self._grams.take(self.places(candidates), mode="clip") == candidates
        )
        return is_member

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._grams, ngrams)


def sum_counts_by_key(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum (sorted keys, counts) pairs by key, using memory proportional to the number of distinct keys."""
    pending = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    size = 0
    merge_threshold = _MAX_PENDING_COUNTS
    for part in partial_counts:
        pending.append(part)
        size += len(part[0])
        if size > merge_threshold:
            pending = [_merge_counts(pending)]
            size = len(pending[0][0])
            merge_threshold = max(merge_threshold, 2 * size)
    return _merge_counts(pending)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys.take(sort_indices)
    starts = run_starts(keys)
    return keys.take(starts), np.add.reduceat(counts.take(sort_indices), starts)
