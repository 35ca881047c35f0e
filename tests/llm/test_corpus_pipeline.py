from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    vocabulary_file,
    split_words,
)
from tillwatch.llm.queries import WORD_TOKENIZER, training_sequences

PASSTHROUGH_COLUMNS = {
    "score": "own",
    "predicted": "own",
    "lang_pred": "own",
    "row": "own",
    "version": "own",
    "removed_words": "own",
}


def write_corpus(folder, sample_data, rows):
    schema = pq.read_schema(sample_data / "documents.parquet")
    schema = pa.schema(
        [*schema, *(pa.field(name, pa.string()) for name in PASSTHROUGH_COLUMNS)]
    )
    pq.write_table(
        pa.Table.from_pylist([row | PASSTHROUGH_COLUMNS for row in rows], schema),
        folder / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(sample_data / "labels.parquet"), folder / "labels.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def planted(sample_data):
    """Build synthetic documents, mostly by reversing the word order of high-quality sample documents."""
    high_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(sample_data, "labels")
        if row["quality"] == 1
    }
    rows = read_parquet_rows(sample_data, "documents")
    reversed_docs = (
        row["text"].split()[::-1]
        for row in rows
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    )
    words_a, words_b = [words for words in reversed_docs if 300 < len(words) < 600][:2]
    texts = {
        "clean": " ".join(words_a),
        "unknown script": "დედაენა ყველაზე ლამაზია " * 9,
        "junk": "!! ".join(words_b[:20] * 9).upper(),
        "near copy": " ".join(words_a[1:]),
        "quotes": " ".join(words_b[:100] + words_a[50:120] + words_b[100:]),
    }
    texts_with_ids = enumerate(texts.items(), 10**6)
    return {
        name: {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, (name, text) in texts_with_ids
    }


@pytest.fixture(scope="module")
def finished(spark, sample_data, planted, tmp_path_factory):
    rows = read_parquet_rows(sample_data, "documents")
    edge_cases = [
        {"doc_id": 2 * 10**6 + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [{"text": rows[1]["text"]}]
    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        sample_data,
        [*rows, *rows[:2], *planted.values(), *edge_cases],
    )
    assert corpus_pipeline.run(spark, folder, folder).count()
    return folder


@pytest.fixture(scope="module")
def stages(finished):
    return {
        name: pq.read_table(finished / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_drops_expected_documents(stages, planted):
    ids = {name: {row["doc_id"] for row in rows} for name, rows in stages.items()}
    stages_passed = {
        name: sum(row["doc_id"] in stage_ids for stage_ids in ids.values())
        for name, row in planted.items()
    }
    assert stages_passed == {
        "clean": 5,
        "unknown script": 0,
        "junk": 1,
        "near copy": 2,
        "quotes": 5,
    }
    assert (
        ids["language_id"]
        > ids["quality"]
        > ids["near_duplicates"]
        >= ids["repeated_passages"]
        == ids["packing"]
    )


def test_removes_repeated_passage_and_updates_n_chars(stages, planted):
    cleaned_by_id = {row["doc_id"]: row for row in stages["repeated_passages"]}
    assert cleaned_by_id[planted["clean"]["doc_id"]]["text"] == planted["clean"]["text"]
    quoting_doc = cleaned_by_id[planted["quotes"]["doc_id"]]
    assert (
        len(split_words(quoting_doc["text"]))
        == len(split_words(planted["quotes"]["text"])) - 70
    )
    assert quoting_doc["n_chars"] == len(quoting_doc["text"])


def test_preserves_input_columns(stages):
    for rows in list(stages.values())[:-1]:
        assert list(rows[0]) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *PASSTHROUGH_COLUMNS,
        ]
        assert all(row.items() >= PASSTHROUGH_COLUMNS.items() for row in rows)


def test_deduplicates_identical_rows(stages):
    max_rows_per_id = {
        name: max(Counter(row["doc_id"] for row in rows).values())
        for name, rows in stages.items()
    }
    assert (max_rows_per_id["quality"], max_rows_per_id["near_duplicates"]) == (2, 1)


def test_sequences_contain_all_tokens_of_retained_documents(spark, finished, stages):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(WORD_TOKENIZER)))
    expected = {}
    for row in stages["repeated_passages"]:
        expected[row["doc_id"]] = [
            *tokenizer.encode(row["text"], add_special_tokens=False).ids,
            0,
        ]
    sequence_rows = corpus_pipeline.write_training_sequences(spark, finished).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert sum(map(len, sequences.values())) == sum(map(len, expected.values()))
    for piece in stages["packing"]:
        token_ids = sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        assert token_ids == expected[piece["doc_id"]][piece["start"] :][:2048]


def test_rejects_layout_built_from_different_documents(spark, finished):
    layout = spark.read.parquet(str(finished / "packing"))
    with pytest.raises(Exception, match="made from other documents"):
        training_sequences(documents(spark, ["something else"]), layout).collect()


def test_empty_corpus_produces_no_sequences(spark, sample_data, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, sample_data, [])).collect()
        == []
    )
