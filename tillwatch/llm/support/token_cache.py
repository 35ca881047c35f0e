"""Word-level cache of token ids, so that frequent words are tokenized only once."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.support.arrays import from_binary, to_binary
from tillwatch.llm.support.words import word_hashes

_BYTES_PER_ENTRY, _SLOTS_PER_WORD = 16, 4


class TokenCache:
    """Hash table with batched lookups, holding up to `capacity` words in preallocated arrays (64 bytes per word).

    `encode` returns each word's token ids as little-endian 32-bit integers. Lookups compare the full stored word
    to detect hash collisions. When the cache is full, the newest half is evicted, because the words seen first
    tend to be the most frequent.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], Sequence[bytes]], capacity: int = 2**20
    ):
        self._encode = encode
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity, np.int32)
        self._words = _ByteStringBuffer(capacity)
        self._ids = _ByteStringBuffer(capacity)
        # Unused slots point to entry 0, a sentinel holding the empty word with no token ids.
        self._count = 1

    def ids(
        self, vocabulary: list[bytes], codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert a ragged array of words, given as `codes` into `vocabulary`, to a ragged array of token ids."""
        words = pa.array(vocabulary, pa.large_binary())
        slots = word_hashes(vocabulary) % len(self._slots)
        entries = np.minimum(self._slots[slots], self._count - 1)
        misses = np.flatnonzero(
            pc.not_equal(self._words.first(self._count).take(entries), words)
        )
        encoded = pa.array(
            self._encode([vocabulary[code] for code in misses.tolist()]),
            pa.large_binary(),
        )
        lookup = pa.concat_arrays([self._ids.first(self._count).take(entries), encoded])
        lookup_indices = np.arange(len(words))
        lookup_indices[misses] = len(words) + np.arange(len(misses))
        self._remember(slots[misses], words.take(misses), encoded)
        data, word_bounds = from_binary(lookup.take(lookup_indices[codes]))
        return data.view("<i4"), word_bounds[bounds] // 4

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        if self._words.put(self._count, words) and self._ids.put(self._count, ids):
            self._slots[slots] = self._count + np.arange(len(words))
            self._count += len(words)
        else:
            self._count = max(1, self._count // 2)


class _ByteStringBuffer:
    """Fixed-size buffer of contiguously stored byte strings."""

    def __init__(self, capacity: int):
        self._data = np.empty(_BYTES_PER_ENTRY * capacity, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int64)

    def first(self, count: int) -> pa.Array:
        return to_binary(self._data, self._bounds[: count + 1])

    def put(self, index: int, values: pa.Array) -> bool:
        """Write `values` starting at entry `index` if they fit, and return whether they were written."""
        (data, bounds), start = from_binary(values), self._bounds[index]
        fits = index + len(bounds) <= len(self._bounds) and start + len(data) <= len(
            self._data
        )
        if fits:
            (
                self._data[start : start + len(data)],
                self._bounds[index : index + len(bounds)],
            ) = (data, start + bounds)
        return fits
