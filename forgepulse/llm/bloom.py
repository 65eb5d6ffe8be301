"""A Bloom filter of 64-bit hashes, built with Spark and small enough to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

MAX_BITS = 1 << 29

_BITS_PER_HASH = 64
_NUM_PROBES = 8
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at ``MAX_BITS``; exceeding its capacity only raises the false positive rate."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, expected: int) -> BloomFilter:
        """Build a filter from the ``hash`` column, sized for about ``expected`` rows."""
        num_bits = min(MAX_BITS, _BITS_PER_HASH << expected.bit_length())
        base = col("hash").bitwiseAND(_LOW_32_BITS_MASK)
        stride = shiftrightunsigned("hash", 32)
        probes = array(
            *[(base + probe * stride) % num_bits for probe in range(_NUM_PROBES)]
        )
        bits_by_word = hashes_df.select(explode(probes).alias("bit")).groupBy(
            shiftright("bit", 6)
        )
        indices, values = (
            bits_by_word.agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
            .toArrow()
            .columns
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        bits = (hashes & np.uint64(_LOW_32_BITS_MASK)).view(np.int64)
        strides = (hashes >> np.uint64(32)).view(np.int64)
        for _ in range(_NUM_PROBES):
            bits &= 64 * len(self.words) - 1
            hits = np.flatnonzero(self.words[bits >> 6] >> (bits & 63) & 1)
            indices = indices[hits]
            bits = bits[hits] + strides[indices]
        return indices
