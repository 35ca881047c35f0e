import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    random_words,
    shingles_of,
    read_parquet_rows,
)
from tillwatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillwatch.llm.queries import duplicate_documents
from tillwatch.llm.support import tiles
from tillwatch.llm.support.arrays import from_binary
from tillwatch.llm.support.shingles import ShingleSets
from tillwatch.llm.support.similarity import SimilarityConfig
from tillwatch.sources.literals import create_literal_df


def expected_groups(rows):
    doc_shingles = [
        (doc_id, shingles_of(text)) for doc_id, text in rows if doc_id is not None
    ]
    min_ids = brute_force_components(*zip(*doc_shingles, strict=True))
    groups = [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, shingles), min_id in zip(doc_shingles, min_ids, strict=True)
    ]
    return Counter(
        groups
        + [
            (None, len(shingles_of(text)), None, True)
            for doc_id, text in rows
            if doc_id is None
        ]
    )


def make_edge_case_rows():
    """Build variants above and below the threshold, a transitive chain, many texts sharing a passage, and edge cases."""
    rng = random.Random(0)
    base_words = random_words(1, 150)
    long_doc_words = random_words(2, 600)
    shared_passage = random_words(3, 80)
    texts = []
    for i in range(150):
        variant = list(base_words)
        for position in rng.sample(range(0, 150, 10), rng.randint(0, 7)):
            variant[position] = rng.choice(["one", f"own{i}"])
        texts.append(variant)
    texts += [long_doc_words[start : start + 100] for start in range(0, 400, 10)]
    texts += [
        shared_passage + random_words(100 + i, rng.randint(8, 40)) for i in range(60)
    ]
    at_threshold = random_words(4, 104)
    below_threshold = random_words(5, 104)
    texts += [at_threshold, at_threshold[:79], below_threshold, below_threshold[:78]]
    texts = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["Two  Words", "two\nwords", "two words more"]
    )
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, " ".join(base_words)),
        (7, texts[7]),
        (8, " ".join(long_doc_words)),
    ]


@pytest.mark.parametrize("crowd_weight", [10**9, 10_000])
def test_groups_match_brute_force(spark, monkeypatch, crowd_weight):
    monkeypatch.setattr(tiles, "HEAVIEST_BLOCK", 10_000)
    monkeypatch.setattr(tiles, "CROWD_WEIGHT", crowd_weight)
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns(
        {name: lit("own") for name in ("kept", "version", "unit", "bands")}
    )
    assert Counter(
        map(tuple, near_duplicate_groups(docs).collect())
    ) == expected_groups(rows)


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_data, "documents")
    ]
    assert Counter(
        map(tuple, duplicate_documents(spark, sample_data).collect())
    ) == expected_groups(rows)


def test_deduplication_keeps_smallest_id_and_preserves_columns(spark):
    docs = documents(
        spark, [(5, "a b"), (2, "A B"), (9, None), (None, "a b")]
    ).withColumn("version", lit("own"))
    assert set(drop_near_duplicates(docs).collect()) == {
        (2, "A B", "own"),
        (9, None, "own"),
        (None, "a b", "own"),
    }


def test_deduplicates_repeated_documents(spark):
    rows = [
        (1, "a b", "web"),
        (1, "a b", "books"),
        (1, "c d", "web"),
        (2, "a b", "web"),
        (3, "", "web"),
    ]
    docs = create_literal_df(
        spark,
        2 * [*rows, (None, "e", "web")],
        "doc_id long, text string, source string",
    )
    actual = Counter(map(tuple, drop_near_duplicates(docs.repartition(3)).collect()))
    assert actual == {
        (1, "a b", "books"): 1,
        (1, "c d", "web"): 1,
        (3, "", "web"): 2,
        (None, "e", "web"): 2,
    }


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("common", "error", "passing"), [(950, 0.02, 1), (750, 0.04, 1), (400, 0.09, 0)]
)
def test_odd_sketch_error_decreases_with_similarity(common, error, passing):
    config = SimilarityConfig()
    set_size = (1000 + common) // 2
    unions = np.random.default_rng(common).integers(0, 2**63, (300, 1000))
    sets = ShingleSets(
        np.sort([unions[:, :set_size], unions[:, -set_size:]]).ravel(),
        np.arange(601) * set_size,
    )
    left, right = (
        from_binary(config.signatures(sets)["sketch"])[0]
        .view(np.uint64)
        .reshape(2, 300, -1)
    )
    assert np.sqrt(np.mean((config.estimate(left, right) - common / 1000) ** 2)) < error
    assert config.passes_screen(left, right).mean() == pytest.approx(passing, abs=0.004)


def test_lsh_band_count_depends_on_target_recall():
    assert SimilarityConfig(recall=0.99, band_samples=4, collisions=1).bands == 13
    assert SimilarityConfig(recall=0.999, band_samples=4, collisions=1).bands == 19
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(recall=1)
