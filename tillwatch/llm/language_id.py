"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, "Language Geometry", 2016).

Each letter has a fixed random vector of +1 and -1. Three letter vectors are bound into a trigram vector by rotating
each by its position and multiplying them elementwise. Vectors of distinct trigrams are nearly orthogonal.
A text's profile is the sum of its trigram vectors, and a language's prototype is the sum of its texts' profiles.
"""

import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.llm.support.arrays import mix64, to_struct
from tillwatch.llm.support.workers import (
    Batches,
    apply_text_udf,
    iter_slices,
    sum_over_partitions,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_TRIGRAM_BLOCK_SIZE = 1024
_COMMON_TRIGRAM_FRACTION = 1 / 200


@dataclass(frozen=True)
class Prototypes:
    """The learned languages in alphabetical order, each with a unit-norm prototype vector."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language, its cosine similarity and its margin over the runner-up."""
        best_idx = np.full(len(texts), len(self.languages))
        similarities = np.zeros((len(texts), len(self.languages)))
        if self.languages:
            profiles = _bundle(
                _extract_trigrams(texts), np.arange(len(texts)), self.vectors.shape[1]
            )
            norms = np.linalg.norm(profiles, axis=1)
            nonzero_idx = np.flatnonzero(norms)
            similarities[nonzero_idx] = (
                np.einsum("ij,kj->ik", profiles[nonzero_idx], self.vectors)
                / norms[nonzero_idx, None]
            )
            best_idx[nonzero_idx] = similarities[nonzero_idx].argmax(axis=1)
        second_score, best_score = np.sort(
            np.pad(similarities.clip(0, 1), ((0, 0), (2, 0)))
        ).T[-2:]
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct(
            lang_pred=labels.take(best_idx),
            score=best_score,
            margin=best_score - second_score,
        )


def learn_prototypes(docs: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Learn one prototype per `lang` from the full `text` of its rows.

    Rows with a null `lang` or no letters are ignored, and rows are not deduplicated. Raises ValueError for more
    than `MAX_LANGUAGES` labels, which bounds the data collected to the driver and later broadcast.
    """
    labelled = docs.select("text", "lang").dropna(subset="lang")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def bundle_by_language(batches: Batches) -> dict[str, np.ndarray]:
        sums = defaultdict(lambda: np.zeros(dimensions))
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            labels = sub_batch["lang"].dictionary_encode()
            profiles = _bundle(
                _extract_trigrams(sub_batch["text"]),
                labels.indices.to_numpy(),
                dimensions,
            )
            for language, profile in zip(
                labels.dictionary.to_pylist(), profiles, strict=True
            ):
                sums[language] += profile
        return sums

    sums = sum_over_partitions(labelled, bundle_by_language)
    languages = tuple(
        sorted(language for language, vector in sums.items() if vector.any())
    )
    vectors = np.array(
        [sums[language] / np.linalg.norm(sums[language]) for language in languages]
    )
    return Prototypes(languages, vectors.reshape(-1, dimensions))


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred`, the language whose prototype is nearest to the full `text`, and its cosine similarity `score`.

    `margin` is the score gap to the runner-up and is near 0 for mixed-language text. Negative similarities are
    clipped to 0, and ties are broken alphabetically. Text that is null or has no letters gets `und` with score 0,
    as does all text if no language was learned. Rows are processed independently and none are dropped.
    Overwrites any existing columns with the same names.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)
    schema = "lang_pred string, score double, margin double"
    prediction = apply_text_udf(
        lambda texts: broadcast_prototypes.value.classify(texts), schema, "text"
    )
    fields = {name: col("lang_pred")[name] for name in ("lang_pred", "score", "margin")}
    return docs.withColumn("lang_pred", prediction).withColumns(fields)


class _Trigrams(NamedTuple):
    """A batch's distinct trigrams, as three rows of code points, and a sparse text-by-trigram weight matrix."""

    letters: np.ndarray
    text: np.ndarray
    trigram: np.ndarray
    weight: np.ndarray


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, mapping any other character to a space."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _extract_trigrams(texts: pa.Array) -> _Trigrams:
    """Extract the trigram centred on each letter, weighted by 1 + floor(log2 count) so repetition does not dominate."""
    padded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet, inverse = np.unique(
        [_normalize_character(chr(cp)) for cp in unique_code_points],
        return_inverse=True,
    )
    size = len(alphabet)
    # Use int32 keys where possible, as they sort much faster.
    key_type = np.int32 if len(padded) * size**3 < 2**31 else np.int64
    lookup = np.zeros(unique_code_points[-1] + 1, key_type)
    lookup[unique_code_points] = inverse
    symbols = lookup.take(code_points)

    text_idx = np.repeat(np.arange(len(padded), dtype=key_type), list(map(len, padded)))
    keys = (
        (text_idx[1:-1] * size + symbols[:-2]) * size + symbols[1:-1]
    ) * size + symbols[2:]
    keys, counts = np.unique(keys, return_counts=True)
    middle_is_letter = np.array([chr(cp).isalpha() for cp in alphabet])[
        keys // size % size
    ]
    text_idx, trigram_ids = np.divmod(keys[middle_is_letter], size**3)
    unique_trigrams, trigram_ids = _factorize(trigram_ids)
    letters = alphabet[np.array(np.unravel_index(unique_trigrams, (size,) * 3))]
    return _Trigrams(
        letters, text_idx, trigram_ids, np.frexp(counts[middle_is_letter])[1]
    )


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom +1/-1 vector per code point, seeded by the code point so no alphabet is stored."""
    seeds = (code_points.astype(np.uint64)[:, None] << 32) + np.arange(
        -(-dimensions // 64), dtype=np.uint64
    )
    return 1 - 2 * np.unpackbits(
        mix64(seeds).view(np.uint8), axis=1, count=dimensions
    ).view(np.int8)


def _bind(letters: np.ndarray, dimensions: int) -> np.ndarray:
    alphabet, inverse = np.unique(letters, return_inverse=True)
    vectors = letter_vectors(alphabet, dimensions)
    first, middle, last = inverse.reshape(3, -1)
    return (
        np.roll(vectors, 2, axis=1)[first]
        * np.roll(vectors, 1, axis=1)[middle]
        * vectors[last]
    )


def _bundle(trigrams: _Trigrams, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the text profiles in each group by multiplying trigram weights by trigram vectors.

    Common trigrams are processed in blocks across all texts. Rare trigrams are processed text by text, so the
    cost stays linear in text length even for scripts with very many distinct trigrams.
    """
    profiles = np.zeros((group_ids.max() + 1, dimensions))
    is_common = np.bincount(trigrams.trigram) >= _COMMON_TRIGRAM_FRACTION * len(
        profiles
    )
    common_mask = is_common[trigrams.trigram]
    block_ids = (
        np.where(
            common_mask,
            np.cumsum(is_common)[trigrams.trigram],
            -np.cumsum(~common_mask),
        )
        // _TRIGRAM_BLOCK_SIZE
    )
    order = np.argsort(
        block_ids.astype(
            np.min_scalar_type(-len(block_ids) // _TRIGRAM_BLOCK_SIZE - 1)
        ),
        kind="stable",
    )
    for block in filter(
        len, np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1)
    ):
        (rows, row_idx), (columns, col_idx) = _factorize(
            group_ids[trigrams.text[block]]
        ), _factorize(trigrams.trigram[block])
        weights = np.bincount(
            row_idx * len(columns) + col_idx,
            trigrams.weight[block],
            len(rows) * len(columns),
        )
        vectors = _bind(trigrams.letters[:, columns], dimensions)
        profiles[rows] += weights.reshape(len(rows), -1).astype(
            np.float32
        ) @ vectors.astype(np.float32)
    return profiles


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices, using hashing instead of sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
