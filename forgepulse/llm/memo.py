"""Memoise a function over millions of short byte strings without allocating a Python object per key."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgepulse.llm.words import extend_hashes

_SLOT_BITS = 22
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class DirectMappedCache:
    """A cache that hashes each key to one slot, overwrites the slot on collision, and is cleared when full."""

    def __init__(self, value_type: pa.DataType, max_bytes: int = 24 << 20) -> None:
        self._max_bytes = max_bytes
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = pa.nulls(1, pa.large_binary())
        self._values = pa.nulls(1, value_type)

    def apply(
        self, function: Callable[[pa.Array], pa.Array], keys: pa.LargeBinaryArray
    ) -> pa.Array:
        """Return the value for each key, calling ``function`` once with the distinct keys that miss the cache."""
        if self._keys.nbytes > self._max_bytes:
            self._keys, self._values, self._places[:] = (
                self._keys[:1],
                self._values[:1],
                0,
            )
        slots = _hash_to_slots(keys)
        entry_indices = self._places.take(slots)
        is_miss = np.asarray(
            pc.not_equal(self._keys.take(entry_indices), keys).fill_null(True)
        )
        new_keys = keys.filter(is_miss).dictionary_encode()
        self._places[slots[is_miss]] = entry_indices[is_miss] = (
            len(self._keys) + new_keys.indices.to_numpy()
        )
        self._keys = pa.concat_arrays([self._keys, new_keys.dictionary])
        self._values = pa.concat_arrays([self._values, function(new_keys.dictionary)])
        return self._values.take(entry_indices)


def _hash_to_slots(keys: pa.LargeBinaryArray) -> np.ndarray:
    """Map each key to a slot by hashing its first and last eight bytes."""
    _, offsets, data = keys.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(keys) + 1, 8 * keys.offset)
    padded = np.pad(np.frombuffer(data, np.uint8), (0, 8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    width = np.minimum(np.diff(offsets), 8)
    prefixes, suffixes = (
        uint64_view[starts] & _PREFIX_MASKS[width]
        for starts in (offsets[:-1], offsets[1:] - width)
    )
    return (
        extend_hashes(extend_hashes(prefixes, suffixes), np.uint64(0))
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)
