"""Classify text quality with regularised quadratic discriminant analysis (Friedman, 1989) on text statistics.

Each class is a Gaussian with its own covariance. High-quality texts cluster tightly while low-quality texts
deviate from them in many directions, so the classes are not linearly separable.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.llm.support.arrays import row_indices, row_sums, to_lists
from tillwatch.llm.support.shingles import build_shingle_sets
from tillwatch.llm.support.words import Words
from tillwatch.llm.support.workers import Batches, apply_text_udf, sum_over_partitions
from tillwatch.operators.joins import prefilter_lookup, salted_join

# Character classes used for ratio features: uppercase letters, digits, prose punctuation and other symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
# Ratios are smoothed with a pseudocount of ordinary words so that very short texts are not outliers.
_PRIOR_WORDS, _BYTES_PER_WORD = 10, 5


class _Gaussian(NamedTuple):
    """One class's Gaussian. `whitener` is the inverse Cholesky factor of its covariance, precomputed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_prior + np.log(self.whitener.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A binary classifier. If either class had no examples, `classes` is empty and every text scores `prior`."""

    classes: tuple[_Gaussian, ...]
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of `features`."""
        if not self.classes:
            return np.full(len(features), self.prior)
        log_negative, log_positive = (
            gaussian.log_density(features) for gaussian in self.classes
        )
        return np.exp(-np.logaddexp(0, log_negative - log_positive))


def learn_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.02
) -> Discriminant:
    """Fit the classifier on all `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, and towards a diagonal matrix by
    `shrinkage`, which must be positive. Tasks return only sums and sums of products. Null ids and other label
    values are ignored. Duplicate documents all count, while labels are deduplicated.
    """
    labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    labelled = prefilter_lookup(docs.select("doc_id", "text"), labels.select("doc_id"))
    features = labelled.select(
        "doc_id",
        apply_text_udf(_statistics_column, "array<double>", "text").alias("statistics"),
    )
    # A shuffle between the two Python steps lets them reuse one worker; a broadcast join would need two per task.
    sums = sum_over_partitions(
        salted_join(features, labels.hint("merge"), "doc_id"), _moments_by_class
    )
    moments = {
        int(label): flat.reshape(round(len(flat) ** 0.5), -1)
        for label, flat in sums.items()
    }
    return fit_discriminant(moments, pooling, shrinkage)


def score_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Add `score`, the probability that the full `text` has quality 1, and `predicted` (1 if `score` >= 0.5, else 0).

    Null text is scored as empty text, whose ratios are all 0. Rows are scored independently and none are dropped.
    Existing `score` and `predicted` columns are replaced.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.scores(text_statistics(texts))), "double", "text"
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def fit_discriminant(
    moments: dict[int, np.ndarray], pooling: float, shrinkage: float
) -> Discriminant:
    """Fit from per-class moment matrices, each the sum of outer products of that class's `[1, *features]` rows."""
    counts = [moments[label][0, 0] if label in moments else 0 for label in (0, 1)]
    prior = (counts[1] + 1) / (sum(counts) + 2)
    if not all(counts):
        return Discriminant((), prior)
    pooled = sum(
        count * _covariance(moments[label]) for label, count in enumerate(counts)
    ) / sum(counts)
    diagonal = np.diag(
        np.maximum(_covariance(moments[0] + moments[1]).diagonal(), 1e-4)
    )
    classes = []
    for label, count in enumerate(counts):
        covariance = (1 - pooling) * _covariance(moments[label]) + pooling * pooled
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal)
        classes.append(
            _Gaussian(
                moments[label][0, 1:] / count,
                np.linalg.inv(factor),
                np.log(count / sum(counts)),
            )
        )
    return Discriminant(tuple(classes), prior)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text: log sizes, then ratios with an arcsine square root to stabilise variance."""
    words = Words(texts)
    n_words = np.diff(words.bounds)
    word_bytes = words.ends - words.starts
    n_lines = np.diff(np.searchsorted(words.line_bounds(), words.bounds))
    smoothed_words = n_words + _PRIOR_WORDS
    smoothed_bytes = row_sums(word_bytes, words.bounds) + _PRIOR_WORDS * _BYTES_PER_WORD
    sizes = [
        smoothed_words,
        smoothed_words / (n_lines + 1),
        smoothed_bytes / smoothed_words,
    ]

    doc_word_keys = row_indices(words.bounds) * len(words.vocabulary) + words.codes
    word_counts = [
        row_sums(np.diff(doc_word_keys, prepend=-1) == 0, words.bounds),
        row_sums(word_bytes == 1, words.bounds),
        row_sums(word_bytes > 20, words.bounds),
        *(_count_repeated_ngrams(words, length) for length in (1, 2, 5)),
    ]
    ratios = [
        *(count / smoothed_words for count in word_counts),
        *(_character_counts(words).T / smoothed_bytes),
    ]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])


def _count_repeated_ngrams(words: Words, length: int) -> np.ndarray:
    n_words = np.diff(words.bounds)
    n_distinct = np.diff(
        build_shingle_sets(words, words.bounds[:-1], n_words, length).bounds
    )
    return np.maximum(n_words - length + 1 - n_distinct, 0)


def _character_counts(words: Words) -> np.ndarray:
    class_ids = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=1):
        class_ids[list(characters.encode())] = class_id
    class_ids = class_ids.take(words.data)
    indices = np.flatnonzero(class_ids > 0)
    class_ids, bounds = class_ids[indices], np.searchsorted(indices, words.text_bounds)
    return np.column_stack(
        [row_sums(class_ids == i + 1, bounds) for i in range(len(_CHARACTER_CLASSES))]
    )


def _statistics_column(texts: pa.Array) -> pa.Array:
    features = text_statistics(texts)
    return to_lists(features.ravel(), np.arange(len(texts) + 1) * features.shape[1])


def _moments_by_class(batches: Batches) -> dict[str, np.ndarray]:
    moments = {}
    for batch in batches:
        features = batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
        rows = np.column_stack([np.ones(len(batch)), features])
        labels = batch["quality"].to_numpy()
        for label in np.unique(labels):
            moments[str(label)] = (
                moments.get(str(label), 0)
                + rows[labels == label].T @ rows[labels == label]
            )
    return moments


def _covariance(moments: np.ndarray) -> np.ndarray:
    mean = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
