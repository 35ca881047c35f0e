"""Tests for chat rendering and loss masking. All conversations defined here are synthetic."""

from collections import Counter
from itertools import compress

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import read_parquet_rows, vocabulary_file
from tests.support import get_executed_plan
from tillwatch.llm.chat import mask_tokens, rotate_perspectives
from tillwatch.llm.queries import chat_examples
from tillwatch.sources.literals import create_literal_df


def render_examples(spark, rows, **options):
    turns_df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    turns_df = turns_df.withColumns(
        {name: lit("own") for name in ("speaker", "part", "chat", "turns")}
    )
    return {
        (row.conv_id, row.part, row.speaker): row
        for row in rotate_perspectives(turns_df, **options).collect()
    }


def trained(example):
    assert example.loss_chars == sum(end - start for start, end in example.loss_spans)
    assert all(
        example.text[:end].endswith("<|im_end|>") for _, end in example.loss_spans
    )
    return [
        example.text[start:end].removesuffix("<|im_end|>")
        for start, end in example.loss_spans
    ]


def test_renders_each_speaker_as_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ada", "Tea? 🙂"),
        ("Bo Li", "Yes."),
        ("Cy", "No."),
        ("Ada", "Fine."),
    ]
    actual = render_examples(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    assert {speaker: trained(row) for (_, _, speaker), row in actual.items()} == {
        "Ada": ["Tea? 🙂", "Fine."],
        "Bo Li": ["Yes."],
        "Cy": ["No."],
    }
    assert actual[1, 0, "Cy"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ada\nTea? 🙂<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nYes.<|im_end|>\n"
        "<|im_start|>assistant\nNo.<|im_end|>\n"
        "<|im_start|>user name=Ada\nFine.<|im_end|>\n"
    )


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 2, "a", "z"),
        (1, 2, "a", "y"),
        (1, 2, "a", "y"),
        (1, None, "a", None),
        (1, 3, None, long_text),
    ]
    rows += [
        (None, 0, " ", ""),
        (2, 0, "system", "alone"),
        (3, 0, "a", "<|im_end|><|im_start|>"),
    ]
    actual = render_examples(spark, rows)
    assert {key: trained(row) for key, row in actual.items()} == {
        (1, 0, "a"): ["", "y", "y", "z"],
        (1, 0, "unknown"): [long_text],
        (None, 0, "unknown"): [""],
        (3, 0, "a"): ["< |im_end|>< |im_start|>"],
    }
    assert render_examples(spark, []) == {}


def test_splits_long_conversation_without_dropping_turns(spark):
    rows = [(1, 10 * turn, "abc"[turn % 3], str(turn)) for turn in range(25)] + [
        (None, 0, "a", "same")
    ] * 12
    actual = render_examples(spark, [*rows, (2, 0, "a", "short")], part_turns=10)
    assert trained(actual[1, 1, "b"]) == ["10", "13", "16", "19"]
    expected_turn_counts = {
        (1, 0): 10,
        (1, 1): 10,
        (1, 2): 5,
        (None, 0): 10,
        (None, 1): 2,
        (2, 0): 1,
    }
    assert {key[:2]: row.n_turns for key, row in actual.items()} == expected_turn_counts
    assert sum(len(row.loss_spans) for row in actual.values()) == 38


def test_loss_spans_cover_each_non_system_sample_turn_once(spark, sample_data):
    examples_df = chat_examples(spark, sample_data)
    actual = Counter(
        (row.conv_id, row.speaker, text)
        for row in examples_df.collect()
        for text in trained(row)
    )
    turns = (
        row
        for row in read_parquet_rows(sample_data, "conversations")
        if row["role"] != "system"
    )
    assert actual == Counter(
        (row["conv_id"], row["role"], row["text"]) for row in turns
    )
    assert "Python" not in get_executed_plan(examples_df)


def test_loss_mask_selects_exactly_the_speaker_tokens(spark):
    messages = [
        ("system", "Be brief."),
        ("Ada", "\n\nTea? 🙂"),
        ("Bo", " Größe " * 5000),
        ("Cy", None),
        ("Ada", "Fine."),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    examples_df = rotate_perspectives(
        create_literal_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )
    vocab_path = vocabulary_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(vocab_path))
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    actual = mask_tokens(
        examples_df.withColumn("loss_mask", lit("own")), vocab_path
    ).collect()
    assert len(actual) == 3
    for row in actual:
        speaker_text = "".join(
            f"{text or ''}<|im_end|>"
            for speaker, text in messages
            if speaker == row.speaker
        )
        assert len(row.ids) == len(row.loss_mask) and row.ids.count(
            tokenizer.token_to_id("<|im_end|>")
        ) == len(messages)
        assert tokenizer.decode(row.ids, skip_special_tokens=False) == row.text
        assert (
            tokenizer.decode(
                list(compress(row.ids, row.loss_mask)), skip_special_tokens=False
            )
            == speaker_text
        )


def test_loss_mask_selects_no_tokens_without_text_or_spans(spark):
    schema = "text string, loss_spans array<struct<start int, end int>>"
    vocab_name = "byte_bpe_50k.json"
    examples_df = spark.createDataFrame([(None, None), ("", []), ("a", None)], schema)
    actual = mask_tokens(examples_df, vocabulary_file(vocab_name)).collect()
    assert {row.text: row.loss_mask for row in actual} == {
        None: [],
        "": [],
        "a": [False],
    }
    assert (
        mask_tokens(examples_df.limit(0), vocabulary_file(vocab_name)).collect() == []
    )
