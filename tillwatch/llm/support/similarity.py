"""Near-duplicate criteria for shingle sets, and the signatures used to find candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillwatch.llm.support.arrays import mix64, to_binary, to_lists
from tillwatch.llm.support.chances import binomial_tail_probability
from tillwatch.llm.support.shingles import ShingleSets

SIGNATURE_SCHEMA = "fingerprint binary, bands array<long>, sketch binary"
_SKETCH_DEVIATIONS = 5

Counts = int | np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity settings and the MinHash LSH parameters tuned to them.

    Attributes:
        threshold: Minimum Jaccard similarity required to link a pair.
        shingle_words: Number of words per shingle.
        recall: Minimum probability that a pair exactly at the threshold becomes a candidate. Sets the number of bands.
        band_samples: Number of MinHash samples per band, all of which must match for a collision.
        collisions: Minimum number of colliding bands for a candidate pair. Values above 1 filter out most texts
            that only share boilerplate.
        sketch_bits: Size of the odd sketches that prefilter candidates, a multiple of 64. 0 disables the prefilter.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.9999
    band_samples: int = 5
    collisions: int = 3
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.sketch_bits % 64 == 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and sketch_bits a multiple of 64"
            )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def bands(self) -> int:
        """Minimum number of bands needed to achieve `recall`."""
        collision_prob = self.threshold**self.band_samples
        valid_band_counts = (
            n
            for n in count(self.collisions)
            if binomial_tail_probability(self.collisions, n, collision_prob)
            >= self.recall
        )
        return next(valid_band_counts)

    @property
    def samples(self) -> int:
        """Number of MinHash samples per set."""
        return self.bands * self.band_samples

    def is_reached(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic to avoid rounding."""
        return (
            intersection_size * self._exact_threshold.denominator
            >= union_size * self._exact_threshold.numerator
        )

    def signatures(self, sets: ShingleSets) -> dict[str, pa.Array]:
        """Compute the `SIGNATURE_SCHEMA` columns for each set."""
        samples = sets.min_hashes(self.samples)
        sample_hashes = mix64(
            samples + (np.arange(self.samples, dtype=np.uint64) << 32)
        )
        bands = sample_hashes.reshape(-1, self.band_samples).sum(axis=1).view(np.int64)
        rows = np.arange(len(samples) + 1)
        return {
            "fingerprint": sets.fingerprints(),
            "bands": to_lists(bands, rows * self.bands),
            "sketch": to_binary(
                self._odd_sketches(sample_hashes), rows * (self.sketch_bits // 64)
            ).cast(pa.binary()),
        }

    def _odd_sketches(self, sample_hashes: np.ndarray) -> np.ndarray:
        """Build each set's sketch by flipping one bit per sample (Mitzenmacher, Pagh and Pham, "Odd Sketches", 2014)."""
        sketches = np.zeros(len(sample_hashes) * self.sketch_bits // 64, np.uint64)
        if self.sketch_bits:
            bits = (
                sample_hashes % self.sketch_bits
                + np.arange(len(sample_hashes), dtype=np.uint64)[:, None]
                * self.sketch_bits
            )
            np.bitwise_xor.at(
                sketches,
                (bits.ravel() // 64).astype(np.int64),
                np.uint64(1) << bits.ravel() % 64,
            )
        return sketches

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from two arrays of odd sketches, with 64-bit words along the last axis.

        Shared samples cancel in the XOR of two sketches. Its set bits reflect only the few samples that differ, so
        the estimate is most accurate for highly similar sets.
        """
        odd_bits = np.zeros(
            np.broadcast_shapes(left.shape, right.shape)[:-1],
            np.min_scalar_type(self.sketch_bits),
        )
        for left_word, right_word in zip(
            np.moveaxis(left, -1, 0).copy(),
            np.moveaxis(right, -1, 0).copy(),
            strict=True,
        ):
            odd_bits += np.bitwise_count(left_word ^ right_word)
        return self._estimate_by_odd_bits[odd_bits]

    def passes_screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the sketch pairs to verify exactly, excluding those estimated far below the threshold."""
        if not self.sketch_bits:
            return np.ones(len(right), bool)
        return self.estimate(left, right) >= self._least_estimate

    @cached_property
    def _estimate_by_odd_bits(self) -> np.ndarray:
        parity_bias = np.maximum(
            1 - 2 * np.arange(self.sketch_bits + 1) / self.sketch_bits, 1e-12
        )
        differing_samples = -self.sketch_bits / 2 * np.log(parity_bias)
        return np.maximum(1 - differing_samples / (2 * self.samples), 0)

    @cached_property
    def _least_estimate(self) -> float:
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        return self.threshold - _SKETCH_DEVIATIONS * math.sqrt(
            sampling_variance + sketch_variance
        )
