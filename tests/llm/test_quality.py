import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, read_parquet_rows
from tillwatch.llm.quality import fit_discriminant, learn_quality, score_quality
from tillwatch.llm.queries import document_quality
from tillwatch.sources.literals import create_literal_df


def example(number):
    """Generate synthetic text: plain words if `number` is odd, otherwise all-caps text or a repeated phrase."""
    words = random_words(number, 40 + number)
    low_quality_text = (
        "!! ".join(words).upper() if number % 4 else " ".join(words[:3] * 30)
    )
    return " ".join(words) if number % 2 else low_quality_text


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    class_samples = [rng.normal(0, 3, (50, 3)), rng.normal(1, 1, (150, 3))]
    points = rng.normal(0, 2, (20, 3))
    covariances = [np.cov(rows.T, bias=True) for rows in class_samples]
    pooled = (covariances[0] + 3 * covariances[1]) / 4
    diagonal = np.diag(np.vstack(class_samples).var(axis=0))
    densities = []
    for rows, covariance in zip(class_samples, covariances, strict=True):
        covariance = 0.9 * (0.8 * covariance + 0.2 * pooled) + 0.1 * diagonal
        centered = points - rows.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            len(rows) * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        )
    design_matrices = [
        np.column_stack([np.ones(len(rows)), rows]) for rows in class_samples
    ]
    model = fit_discriminant(
        {label: rows.T @ rows for label, rows in enumerate(design_matrices)}, 0.2, 0.1
    )
    assert model.scores(points) == pytest.approx(densities[1] / sum(densities))


def test_classifies_unseen_documents_and_scores_edge_case_rows(spark):
    rows = [
        *enumerate([*map(example, range(80)), *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (1, example(1)),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("old") for name in ("score", "predicted", "quality")}
    )
    labels_df = labels(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(40)]
        + [(1, 1), (41, None), (42, 7), (None, 0), (999, 0)],
    )
    model = learn_quality(docs, labels_df)
    actual = score_quality(docs, model).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.quality == "old"
        for row in actual
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in actual if row.doc_id in range(80)
    )
    assert len({row.score for row in actual if not row.text}) == 1
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 0), (1, 1)], 0.5)]
)
def test_score_equals_prior_for_uninformative_labels(spark, known, score):
    docs = documents(spark, ["same text", "same text"])
    actual = score_quality(docs, learn_quality(docs, labels(spark, known))).collect()
    assert [row.score for row in actual] == pytest.approx([score, score])


def test_per_class_recall_on_held_out_sample_documents(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(sample_data, "labels")
    }
    actual = document_quality(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    for label in (0, 1):
        held_out = [
            row
            for row in actual
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.95
