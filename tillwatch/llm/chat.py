"""Build training examples from multi-party conversations, one from each participant's perspective."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)
from tokenizers import Tokenizer

from tillwatch.llm.support.arrays import from_lists, concat_ranges, to_lists, to_struct
from tillwatch.llm.support.numbering import with_row_number
from tillwatch.llm.support.tokenizer import TextTokenizer
from tillwatch.llm.support.workers import apply_text_udf
from tillwatch.operators.joins import broadcast_if_small, salted_join
from tillwatch.sources.files import Location


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, a header line, the text, `closing` and a newline.

    Attributes:
        system_role: The role used for system prompts. It does not count as a participant.
        unnamed: The default speaker name for turns without a role.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_role: str = "system"
    unnamed: str = "unknown"


def rotate_perspectives(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as `assistant` and others as `user name=...`.

    `turns` has `conv_id`, `turn`, `text` and the speaker's name in `role`; other columns are ignored. Returns
    `conv_id`, `part`, `speaker`, the rendered `text`, `n_turns`, `loss_spans` and `loss_chars`. `loss_spans` holds
    the zero-based `start` and `end` character offsets of the speaker's text, including each closing token, and
    `loss_chars` is their total length.

    Conversations longer than `part_turns` turns are split into parts, each rendered for its own speakers. Turns
    are ordered by `turn` (nulls first), speaker and text, and are not deduplicated. Null text is treated as empty,
    and rows with a null `conv_id` form one conversation. The template's special tokens are escaped with a space
    when they occur in a text or name. Empty and system-only conversations produce no examples.
    """
    speaker = coalesce(nullif(trim("role"), lit("")), lit(template.unnamed))
    text = _escape_special_tokens(coalesce("text", lit("")), template)
    turns = turns.select(
        struct("conv_id").alias("chat"),
        "turn",
        speaker.alias("speaker"),
        text.alias("text"),
    )
    sorted_turns = sort_array(collect_list(struct("turn", "speaker", "text")))
    parts = (
        _assign_parts(turns, part_turns)
        .groupBy("chat", "part")
        .agg(sorted_turns.alias("turns"))
    )

    participants = array_remove(array_distinct("turns.speaker"), template.system_role)
    examples = parts.withColumn("speaker", explode(participants))
    examples = examples.withColumn(
        "messages",
        transform(
            "turns", lambda turn: _render_message(turn, col("speaker"), template)
        ),
    )
    return examples.select(
        "chat.conv_id",
        "part",
        "speaker",
        array_join("messages.text", "").alias("text"),
        size("messages").alias("n_turns"),
        _loss_spans(col("messages")).alias("loss_spans"),
        aggregate(
            "messages.trained", lit(0), lambda acc, loss_chars: acc + loss_chars
        ).alias("loss_chars"),
    )


def mask_tokens(
    examples: DataFrame,
    tokenizer_file: Location,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add each example's token `ids` and `loss_mask`, which is true for the tokens inside its `loss_spans`.

    Text is split at span boundaries before tokenizing, so no token crosses one. The template's delimiters are
    special tokens, assigned the next free ids if missing from the vocabulary. Null text yields no tokens, and null
    spans yield an all-false mask. Rows are processed independently and none are dropped. Overwrites any existing
    `ids` and `loss_mask` columns.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.add_special_tokens([template.opening, template.closing])
    broadcast_tokenizer = examples.sparkSession.sparkContext.broadcast(
        TextTokenizer(tokenizer.to_str())
    )

    def tokenize(texts: pa.Array, spans: pa.Array) -> pa.Array:
        split_texts = list(
            map(_split_at_span_boundaries, texts.to_pylist(), spans.to_pylist())
        )
        segments, example_offsets = from_lists(
            pa.array(split_texts, pa.list_(pa.large_string()))
        )
        ids, segment_offsets = broadcast_tokenizer.value.by_text(segments)
        in_loss_span = (
            concat_ranges(np.zeros(len(texts), np.int64), np.diff(example_offsets)) % 2
            == 1
        )
        mask = np.repeat(in_loss_span, np.diff(segment_offsets))
        offsets = segment_offsets[example_offsets]
        return to_struct(ids=to_lists(ids, offsets), loss_mask=to_lists(mask, offsets))

    tokens = apply_text_udf(
        tokenize, "ids array<int>, loss_mask array<boolean>", "text", "loss_spans"
    )
    return examples.withColumn("ids", tokens).withColumns(
        {name: col("ids")[name] for name in ("ids", "loss_mask")}
    )


def _split_at_span_boundaries(
    text: str | None, spans: list[dict[str, int]] | None
) -> list[str]:
    """Split `text` into segments that alternate between outside and inside `spans`."""
    boundaries = [
        0,
        *(span[name] for span in spans or [] for name in ("start", "end")),
        None,
    ]
    return [(text or "")[start:end] for start, end in pairwise(boundaries)]


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a `part` column. Only conversations longer than `part_turns` need row numbers."""
    long_chats = broadcast_if_small(
        turns.groupBy("chat").count().filter(col("count") > part_turns).select("chat")
    )
    short_chat_turns = salted_join(turns, long_chats, "chat", "left_anti").withColumn(
        "part", lit(0)
    )
    if long_chats.isEmpty():
        return short_chat_turns
    long_chat_turns = with_row_number(
        salted_join(turns, long_chats, "chat", "left_semi"),
        "chat",
        ["turn", "speaker", "text"],
        "part",
    )
    return short_chat_turns.unionByName(
        long_chat_turns.withColumn("part", floor(col("part") / part_turns).cast("int"))
    )


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.opening, template.closing):
        text = replace(text, lit(token), lit(f"{token[:1]} {token[1:]}"))
    return text


def _render_message(turn: Column, speaker: Column, template: ChatTemplate) -> Column:
    """Render a turn from `speaker`'s perspective, with the length of the loss span ending before its final newline."""
    is_assistant = turn.speaker == speaker
    name = _escape_special_tokens(regexp_replace(turn.speaker, r"\s+", "_"), template)
    header = (
        when(is_assistant, "assistant")
        .when(turn.speaker == template.system_role, "system")
        .otherwise(concat(lit("user name="), name))
    )
    text = concat(
        lit(template.opening),
        header,
        lit("\n"),
        turn.text,
        lit(f"{template.closing}\n"),
    )
    loss_chars = when(
        is_assistant, F.length(turn.text) + len(template.closing)
    ).otherwise(0)
    return struct(text.alias("text"), loss_chars.alias("trained"))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        length = acc["length"] + F.length(message.text)
        span = struct(
            (length - 1 - message.trained).alias("start"), (length - 1).alias("end")
        )
        spans = when(message.trained > 0, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct(length.alias("length"), spans.alias("spans"))

    initial_value = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(messages, initial_value, accumulate_spans).spans
