"""Vectorised word tokenisation for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from forgepulse.llm.batches import binary_array_from_offsets, sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Word ``i`` is ``spaced[cuts[i] : cuts[i + 1] - 1]``; text ``t`` starts at word ``bounds[t]``."""

    spaced: bytes
    cuts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # Start byte offset of each word within its text

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> Words:
        """Split texts on runs of ``separators``, which must include a space. ``lower`` lowercases ASCII only."""
        raw_texts = text_bytes(texts)
        joined = b" ".join([*raw_texts, b""])
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(
            joined.translate(translation_table.lower() if lower else translation_table),
            np.uint8,
        )
        is_word_byte = data != ord(" ")
        is_boundary = np.diff(is_word_byte, prepend=False)
        boundary_offsets = np.flatnonzero(is_boundary)
        starts = boundary_offsets[::2]
        ends = boundary_offsets[1::2]
        text_starts = sizes_to_offsets([len(text) + 1 for text in raw_texts])
        bounds = np.searchsorted(starts, text_starts)
        relative_starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(
            data[is_word_byte | is_boundary].tobytes(),
            sizes_to_offsets(ends - starts + 1),
            bounds,
            relative_starts,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

    def stops(self, word_indices: np.ndarray | int) -> np.ndarray:
        """Return the exclusive end byte offset of each given word within its text."""
        return (
            self.starts[word_indices]
            + self.cuts[word_indices + 1]
            - self.cuts[word_indices]
            - 1
        )

    def as_array(self) -> pa.Array:
        """Return all words as an Arrow array, each with a trailing space."""
        return binary_array_from_offsets(self.spaced, self.cuts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary (in ``as_array`` format) and each word's index."""
        encoded = self.as_array().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def run_hashes(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the word n-gram hashes for each n from 1 to ``max_n``. N-grams may cross text boundaries."""
        vocabulary, word_ids = self.numbered()
        hashes = unigram_hashes = hash_words(vocabulary.to_pylist())[word_ids]
        yield hashes
        for offset in range(1, max_n):
            yield (hashes := extend_hashes(hashes[:-1], unigram_hashes[offset:]))


def text_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one element to each sequence."""
    mixed = hashes * np.uint64(_ODD_MULTIPLIER)
    mixed ^= mixed >> np.uint64(32)
    mixed += next_hashes
    return mixed
