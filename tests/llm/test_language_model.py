import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_same_rows
from tillwatch.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tillwatch.llm.log_bilinear import LogBilinear
from tillwatch.llm.queries import document_likelihoods

WORDS = sorted(set(random_words(0, 30)))


def reference_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    scores = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        scores.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((n + 1) / denominator) for n in token_counts),
            )
        )
    return scores


def make_predictable_text(seed):
    """Generate synthetic text in which each word determines the next."""
    start = random.Random(seed).randrange(len(WORDS))
    return " ".join(WORDS[(start + step) % len(WORDS)] for step in range(200))


def random_network():
    network = LogBilinear.untrained(
        7, np.arange(1, 6) / 15, context=2, dimensions=3, seed=0
    )
    rng = np.random.default_rng(0)
    network.weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in network.weights.items()
    }
    return network


@pytest.mark.parametrize("scale", [1, 10_000])
def test_probabilities_sum_to_one_for_each_context(scale):
    network = random_network()
    contexts = np.array([[0, 1], [6, 6], [3, 2]]).repeat(5, axis=0)
    network.weights["outputs"] *= scale
    probabilities = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(5), 3))
    )
    assert probabilities.reshape(3, 5).sum(axis=1) == pytest.approx(1)


def test_nce_gradients_match_finite_differences():
    network = random_network()
    contexts = np.array([[0, 1], [1, 1], [4, 2], [6, 0]])
    targets = np.array([1, 4, 1, 0])
    noise_samples = np.array([[0, 1, 1], [2, 3, 4]])
    weights = network.weights

    def log_likelihood():
        predicted = weights["symbols"][contexts].reshape(4, -1) @ weights["positions"]
        logits = predicted @ weights["outputs"].T + weights["biases"] - np.log(3)
        noise_logits = np.take_along_axis(
            logits, noise_samples.repeat(2, axis=0), axis=1
        )
        return (
            -np.logaddexp(0, -logits[np.arange(4), targets]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    for name, gradient in network.gradients(contexts, targets, noise_samples).items():
        for index in np.ndindex(gradient.shape):
            baseline = log_likelihood()
            weights[name][index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_model_learns_word_order(spark):
    model = train_language_model(
        documents(spark, [make_predictable_text(seed) for seed in range(2000)])
    )
    reversed_text = " ".join(reversed(make_predictable_text(0).split()))
    original_row, reversed_row = sorted(
        score_texts(
            documents(spark, [make_predictable_text(0), reversed_text]), model
        ).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < reversed_row.base_score < 4 * original_row.score < 0


@pytest.mark.parametrize("broadcast_tokens", [0, 12])
def test_edge_case_counts_are_exact_regardless_of_broadcast_limit(
    spark, broadcast_tokens
):
    train_texts = [
        " ".join(random_words(seed, 80, "abc")) for seed in range(20)
    ] + EDGE_CASE_TEXTS[:5]
    rows = [
        *enumerate(train_texts + EDGE_CASE_TEXTS),
        (None, "AB ab never"),
        (1, train_texts[1]),
        (1, "abc"),
    ]
    model = train_language_model(
        documents(spark, train_texts), TrainingConfig(broadcast_tokens=broadcast_tokens)
    )
    actual = score_texts(
        documents(spark, rows).withColumns({"score": lit(1), "row": lit(1)}), model
    ).collect()
    assert len(model.lexicon.keys) <= broadcast_tokens
    assert_same_rows([row[:4] for row in actual], reference_scores(train_texts, rows))
    assert all(-math.inf < row.score < 0 for row in actual)


def test_untrained_single_class_network_matches_unigram_baseline(spark):
    docs = documents(
        spark, [" ".join(random_words(seed, 50, "abc")) for seed in range(9)]
    )
    model = train_language_model(
        docs.filter("doc_id < 6"),
        TrainingConfig(rounds=0, ending_classes=1, predicted_tokens=5),
    )
    assert all(
        row.score == pytest.approx(row.base_score)
        for row in score_texts(docs, model).collect()
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, ["two words"]), model).first()[:4] == (
        0,
        3,
        0,
        0,
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_data, "documents")
    ]
    train_texts_by_id = {
        doc_id: text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    actual = document_likelihoods(spark, sample_data).collect()
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    ]
    assert_same_rows(unigram_scores, reference_scores(train_texts_by_id.values(), rows))
    assert {row.doc_id for row in actual if not row.held_out} == set(train_texts_by_id)
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
