"""Vectorized word splitting and hashing for batches of texts, with no Python loop over word occurrences."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.support.arrays import (
    from_binary,
    from_lists,
    mix64,
    row_indices,
    to_binary,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Words:
    """The whitespace-delimited words in a batch of texts. A null text has no words.

    With `split_stops`, a full stop or comma after an ASCII letter also starts a new word.

    Attributes:
        data, text_bounds: The bytes of the texts, as a ragged array.
        starts, ends: The byte offsets of each word in `data`.
        bounds: The word offsets that delimit each text.
        vocabulary, codes: The distinct words, and each word's index into them. `fold_case` lowercases ASCII letters.
    """

    def __init__(
        self, texts: pa.Array, fold_case: bool = True, split_stops: bool = False
    ):
        self.data, self.text_bounds = from_binary(texts)
        in_word = np.concatenate([[False], ~is_space(self.data), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.text_bounds] = False
        if split_stops:
            is_punctuation = (self.data == ord(".")) | (self.data == ord(","))
            continues_word[1:-1] &= ~(is_letter(self.data[:-1]) & is_punctuation[1:])
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        words = to_binary(self.data, offsets).take(np.arange(1, len(offsets), 2))
        if fold_case:
            words = pc.ascii_lower(words.view(pa.large_string())).view(
                pa.large_binary()
            )
        encoded = words.dictionary_encode()
        self.vocabulary: list[bytes] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.codes = encoded.indices.to_numpy()

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across batches."""
        return word_hashes(self.vocabulary)

    def phrase_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the `lengths` words from each start index, in constant time per phrase."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        ).view(np.int64)

    def spans(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> dict[str, np.ndarray]:
        """Return the `start` and `end` byte offsets of each phrase, relative to the text that contains it."""
        offsets = self.text_bounds[
            np.searchsorted(self.bounds, start_indices, "right") - 1
        ]
        starts = self.starts[start_indices] - offsets
        ends = self.ends[start_indices + lengths - 1] - offsets
        return {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}

    def stretches(
        self, spans: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Invert `spans`: convert each text's byte spans to start word indices, word counts and per-text bounds."""
        spans, bounds = from_lists(spans)
        offsets = self.text_bounds[row_indices(bounds)]
        start_indices, end_indices = (
            self.starts.searchsorted(offsets + spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        return start_indices, end_indices - start_indices, bounds

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self.codes), base, np.uint64).cumprod()
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.vocabulary_hashes[self.codes] * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers

    def line_bounds(self) -> np.ndarray:
        """Return the word offsets that delimit each line, skipping blank lines."""
        return np.union1d(
            np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n"))),
            self.bounds,
        )
