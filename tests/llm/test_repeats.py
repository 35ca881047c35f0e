from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    random_words,
    shingles_of,
    read_parquet_rows,
    split_words,
)
from tests.support import configured
from tillwatch.llm.queries import documents_without_repeats
from tillwatch.llm.repeats import remove_repeats


def text(seed, count):
    return " ".join(random_words(seed, count))


PASSAGE = text(1, 50)
PARAGRAPH = random_words(2, 90)
EDITED_PARAGRAPH = " ".join([*PARAGRAPH[:44], "changed", *PARAGRAPH[45:]])
CASES = {
    "first": f"{text(3, 200)} {PASSAGE} {text(4, 200)}\n{' '.join(PARAGRAPH)}",
    "inside a paragraph": f" Été {text(5, 150)} {PASSAGE.upper()} {text(6, 150)}\n",
    "over short lines": f"{text(7, 5)}\n"
    + PASSAGE.replace(" ", "\n")
    + f"\n{text(8, 5)}",
    "edited paragraph": f"{text(9, 60)}\n{EDITED_PARAGRAPH}\n{text(10, 60)}",
    "one word short": f"{text(11, 60)} {' '.join(PASSAGE.split()[1:])} {text(12, 60)}",
    "repeats itself": f"{text(13, 70)}\n{text(13, 70)}",
    "nothing new": f"{PASSAGE}\n\n{EDITED_PARAGRAPH}\n",
}


def expected_words(rows):
    """Compute each row's ID, removed word count and remaining words by brute force over all paragraphs and windows."""
    min_doc_id_by_window, paragraphs = {}, []
    for row_index, (doc_id, body) in enumerate(rows):
        words, offset = split_words(body if doc_id is not None else ""), 0
        for start in range(len(words) - 49):
            window_hash = hash(tuple(words[start : start + 50]))
            min_doc_id_by_window[window_hash] = min(
                doc_id, min_doc_id_by_window.get(window_hash, doc_id)
            )
        for line in body.split("\n") if words else []:
            if (word_count := len(split_words(line))) >= 50:
                paragraphs.append(
                    (
                        doc_id,
                        shingles_of(line),
                        row_index,
                        range(offset, offset + word_count),
                    )
                )
            offset += word_count
    removed_by_row = [set() for _ in rows]
    component_ids = brute_force_components(
        [row[0] for row in paragraphs], [row[1] for row in paragraphs]
    )
    for (doc_id, _, row_index, positions), start in zip(
        paragraphs, component_ids, strict=True
    ):
        removed_by_row[row_index].update(positions if doc_id != start else ())
    expected = Counter()
    for (doc_id, body), removed in zip(rows, removed_by_row, strict=True):
        words = split_words(body)
        for start in range(len(words) - 49 if doc_id is not None else 0):
            if min_doc_id_by_window[hash(tuple(words[start : start + 50]))] < doc_id:
                removed.update(range(start, start + 50))
        expected[
            doc_id,
            len(removed),
            tuple(word for offset, word in enumerate(words) if offset not in removed),
        ] += 1
    return expected


def actual_words(result):
    return Counter(
        (row.doc_id, row.removed_words, tuple(split_words(row.text))) for row in result
    )


@pytest.fixture(scope="module")
def rows():
    overlapping_texts = [
        f"{text(100 + n, n % 9)} {' '.join(random_words(20, 120)[n % 60 :][:65])} {text(300 + n, 3)}"
        for n in range(90)
    ]
    null_and_duplicate_id_rows = [
        (None, PASSAGE),
        (0, CASES["first"]),
        (5, EDITED_PARAGRAPH),
    ]
    return [
        *enumerate(
            [*CASES.values(), *overlapping_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
        ),
        *null_and_duplicate_id_rows,
    ]


@pytest.fixture(scope="module")
def result(spark, rows):
    colliding_columns = {
        name: lit("own") for name in ("removed_words", "spans", "version", "row", "cut")
    }
    # Disable partition coalescing so that duplicates are detected both within and across tasks.
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return remove_repeats(
            documents(spark, rows).withColumns(colliding_columns)
        ).collect()


def test_removed_words_match_brute_force(rows, result):
    assert actual_words(result) == expected_words(rows)
    assert {(row.spans, row.version, row.row, row.cut) for row in result} == {
        ("own",) * 4
    }


def test_span_removal_preserves_surrounding_text(result):
    rows_by_case = {
        name: next(row for row in result if row.doc_id == doc_id)
        for doc_id, name in enumerate(CASES)
    }
    assert (
        rows_by_case["inside a paragraph"].text
        == f" Été {text(5, 150)} {text(6, 150)}\n"
    )
    assert rows_by_case["over short lines"].text == f"{text(7, 5)}\n{text(8, 5)}"
    assert rows_by_case["edited paragraph"].text == f"{text(9, 60)}\n{text(10, 60)}"
    assert rows_by_case["nothing new"].text == ""
    (span,) = rows_by_case["inside a paragraph"].removed_spans
    assert CASES["inside a paragraph"][span.start : span.end] == PASSAGE.upper()


def test_texts_without_earlier_duplicate_are_unchanged(rows, result):
    unchanged = {(row.doc_id, row.text) for row in result if not row.removed_spans}
    assert (
        unchanged <= set(rows)
        and {rows[0], rows[4], rows[5], (None, PASSAGE)} <= unchanged
    )


def test_sample_corpus_deduplication_matches_brute_force(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_data, "documents")
    ]
    assert actual_words(
        documents_without_repeats(spark, sample_data).collect()
    ) == expected_words(rows)


def test_removes_near_duplicate_paragraphs_from_very_long_document(spark):
    paragraphs = [text(seed, 60) for seed in range(12_000)]
    docs_df = documents(
        spark, ["\n".join(paragraphs), " more\n".join([*paragraphs, "the end"])]
    )
    result_df = remove_repeats(docs_df).select(
        "doc_id", "removed_words", col("text") == "the end"
    )
    assert sorted(result_df.collect()) == [(0, 0, False), (1, 12_000 * 61, True)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
