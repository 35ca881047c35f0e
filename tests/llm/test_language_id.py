import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, read_parquet_rows
from tillwatch.llm import language_id
from tillwatch.llm.language_id import (
    identify_language,
    learn_prototypes,
    letter_vectors,
)
from tillwatch.llm.queries import document_languages
from tillwatch.sources.literals import create_literal_df

# Synthetic languages, each with a different alphabet.
ALPHABETS = {
    "aa": "aeilnorst",
    "bb": "aeoukpzwy",
    "cc": "абвгдежзи",
    "dd": "".join(map(chr, range(0x4E00, 0x4E10))),
}


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "text string, lang string").repartition(2)


def reference_profile(text):
    code_points = [ord(char.lower() if char.isalpha() else " ") for char in f" {text} "]
    profile = np.zeros(2048)
    for trigram, count in Counter(
        zip(code_points, code_points[1:], code_points[2:])
    ).items():
        first, middle, last = letter_vectors(np.array(trigram), 2048)
        profile += (
            (trigram[1] != ord(" "))
            * count.bit_length()
            * (np.roll(first, 2) * np.roll(middle, 1) * last)
        )
    return profile


@pytest.fixture(scope="module")
def examples():
    return [
        (" ".join(random_words(seed, 80, alphabet)), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(8)
    ]


@pytest.fixture(scope="module")
def prototypes(spark, examples):
    return learn_prototypes(
        make_labelled_df(
            spark, [*examples, ("no label", None), (None, "aa"), ("1234", "ee")]
        )
    )


def test_scores_match_cosine_similarity_of_trigram_profiles(
    spark, examples, prototypes
):
    texts = [
        ", ".join(random_words(99, 30, alphabet)).title()
        for alphabet in ALPHABETS.values()
    ]
    actual = sorted(identify_language(documents(spark, texts), prototypes).collect())
    assert (
        [row.lang_pred for row in actual]
        == list(ALPHABETS)
        == list(prototypes.languages)
    )
    for row in actual:
        profile = reference_profile(row.text)
        prototype = sum(
            reference_profile(text) for text, lang in examples if lang == row.lang_pred
        )
        assert row.score == pytest.approx(
            profile @ prototype / np.linalg.norm(profile) / np.linalg.norm(prototype)
        )


def test_mixed_language_text_has_small_margin(spark, prototypes):
    latin_text, cyrillic_text = (
        " ".join(random_words(99, 300, ALPHABETS[lang])) for lang in ("aa", "cc")
    )
    monolingual, mixed = sorted(
        identify_language(
            documents(spark, [latin_text, f"{latin_text} {cyrillic_text}"]), prototypes
        ).collect()
    )
    second_score, top_score = np.sort(
        prototypes.vectors
        @ reference_profile(mixed.text)
        / np.linalg.norm(reference_profile(mixed.text))
    )[-2:]
    assert (
        mixed.margin == pytest.approx(top_score - second_score)
        and mixed.margin < monolingual.margin / 4
    )


def test_returns_prediction_for_every_edge_case_row(spark, prototypes):
    large_alphabet_text = "".join(map(chr, range(0x4E00, 0x6000)))
    long_prefix_text = "1 " * 1_500_000 + "абвгд еж зиба"
    rows = [
        *enumerate(
            [long_prefix_text, large_alphabet_text, "12 + 3 = ½ 🙂", *EDGE_CASE_TEXTS]
        ),
        (None, "x"),
        (6, "x"),
    ]
    docs = documents(spark, rows).withColumns(
        {"score": lit("old"), "lang_pred": lit(1)}
    )
    actual = identify_language(docs, prototypes).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1
        assert row.doc_id != 0 or row.lang_pred == "cc"
    assert identify_language(documents(spark, []), prototypes).collect() == []


def test_breaks_ties_alphabetically_and_returns_und_without_training_data(spark):
    for rows, expected in (([("same", "zz"), ("same", "mm")], "mm"), ([], "und")):
        result_df = identify_language(
            documents(spark, ["same"]), learn_prototypes(make_labelled_df(spark, rows))
        )
        assert (result_df.first().lang_pred, result_df.first().margin) == (expected, 0)


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        learn_prototypes(make_labelled_df(spark, [("one", "aa"), ("two", "bb")]))


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(sample_data, "documents")
    }
    held_out = [
        row for row in document_languages(spark, sample_data).collect() if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
