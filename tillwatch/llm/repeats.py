"""Deduplicate paragraphs and passages across documents, keeping them only in the first document.

Paragraphs that collide in MinHash bands are verified by their exact Jaccard similarity and clustered into
connected components, which also catches edited copies. Paragraph matching misses passages that are embedded in a
long paragraph or span several short ones; the `passages` module detects those.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, inline, struct, when

from tillwatch.llm.passages import find_repeated_windows
from tillwatch.llm.support.arrays import to_lists, to_struct
from tillwatch.llm.support.banding import DOCUMENT_KEY, assign_first_doc, version
from tillwatch.llm.support.shingles import build_shingle_sets
from tillwatch.llm.support.similarity import SIGNATURE_SCHEMA, SimilarityConfig
from tillwatch.llm.support.words import Words
from tillwatch.llm.support.workers import apply_text_udf
from tillwatch.operators.joins import broadcast_stored_if_small
from tillwatch.sources.workspace import MaterializeFn, scratch, written

# Paragraphs are numerous and short, so they use fewer bands than documents and an exact check is cheaper than a sketch.
PARAGRAPH_SIMILARITY = SimilarityConfig(
    recall=0.999, band_samples=4, collisions=1, sketch_bits=0
)

_SPANS_SPARK_TYPE = "array<struct<start int, end int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "removed_words": pa.int64(),
        "removed_spans": _SPANS_ARROW_TYPE,
    }
)


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Remove text that appears in a document with a smaller `doc_id`; add `removed_words` and `removed_spans`.

    Removes paragraphs (lines) of at least `min_words` words that cluster with a paragraph in an earlier document,
    and any `min_words` consecutive words that also appear in an earlier document. Shorter repeats and repeats within
    one document are kept. Matching ignores ASCII case and treats all whitespace as equivalent. Each span's `start`
    and `end` are zero-based character offsets into the original `text`.

    All rows and columns are preserved, except that existing `removed_words` and `removed_spans` columns are
    overwritten. A fully duplicated text becomes empty. Rows with a null text or id are unchanged, and rows that
    share an id are not deduplicated against each other.
    """
    spark = docs.sparkSession
    valid_docs = docs.select("doc_id", "text").dropna()
    with scratch(spark) as materialize_spans:
        with scratch(spark) as materialize:
            paragraphs = materialize_spans(
                _find_repeated_paragraphs(
                    valid_docs, min_words, similarity, materialize
                )
            )
        with scratch(spark) as materialize:
            spans = paragraphs.union(
                find_repeated_windows(valid_docs, min_words, materialize)
            ).groupBy(DOCUMENT_KEY)
            spans = spans.agg(collect_list(struct("start", "end")).alias("spans"))
            spans = written(
                spans.withColumn(
                    "spans",
                    apply_text_udf(
                        _merge_overlapping_spans, _SPANS_SPARK_TYPE, "spans"
                    ),
                )
            )

    keyed = docs.select("doc_id", version(), struct("*").alias("row"))
    with_spans = keyed.join(broadcast_stored_if_small(spans), DOCUMENT_KEY, "left")
    schema = f"text binary, removed_words long, removed_spans {_SPANS_SPARK_TYPE}"
    affected_text = when(col("spans").isNotNull(), col("row.text").cast("binary"))
    cleaned = with_spans.select(
        "row",
        apply_text_udf(_remove_spans_batch, schema, affected_text, "spans").alias(
            "cut"
        ),
    )
    row = col("row").withField(
        "text", coalesce(col("cut.text").cast("string"), "row.text")
    )
    for name in ("removed_words", "removed_spans"):
        row = row.withField(name, col("cut")[name])
    return cleaned.select(row.alias("row")).select("row.*")


def _find_repeated_paragraphs(
    docs: DataFrame,
    min_words: int,
    similarity: SimilarityConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    compute_signatures = partial(
        _compute_paragraph_signatures, min_words=min_words, similarity=similarity
    )
    paragraphs = apply_text_udf(
        compute_signatures,
        f"array<struct<start int, end int, {SIGNATURE_SCHEMA}>>",
        "text",
    ).alias("paragraphs")
    signatures = materialize(
        docs.select("doc_id", version(), paragraphs).select(
            *DOCUMENT_KEY, inline("paragraphs")
        )
    )
    clustered = assign_first_doc(signatures, docs, similarity, materialize)
    return clustered.filter(col("doc_id") != col("first_doc")).select(
        *DOCUMENT_KEY, "start", "end"
    )


def _compute_paragraph_signatures(
    texts: pa.Array, min_words: int, similarity: SimilarityConfig
) -> pa.Array:
    words = Words(texts)
    line_bounds = words.line_bounds()
    long_enough = np.diff(line_bounds) >= min_words
    starts = line_bounds[:-1][long_enough]
    lengths = np.diff(line_bounds)[long_enough]
    signatures = similarity.signatures(
        build_shingle_sets(words, starts, lengths, similarity.shingle_words)
    )
    return to_lists(
        to_struct(**words.spans(starts, lengths), **signatures),
        np.searchsorted(starts, words.bounds),
    )


def _merge_overlapping_spans(lists: pa.Array) -> pa.Array:
    """Sort each text's spans and merge those that overlap."""
    spans = lists.flatten()
    row_prefix = lists.value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, ends = (
        np.sort(row_prefix + spans.field(name).to_numpy()) for name in ("start", "end")
    )
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    bounds = np.searchsorted(starts >> 32, np.arange(len(lists) + 1))
    return to_lists(
        to_struct(start=starts.astype(np.int32), end=ends.astype(np.int32)), bounds
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            _remove_spans(text, spans) if spans else (None, 0, [])
            for text, spans in rows
        ],
        _REMOVAL_ARROW_TYPE,
    )


def _remove_spans(
    text: bytes, spans: list[dict[str, int]]
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Remove `spans` from `text`, replacing each interior gap with a newline if it had one, or else a space."""
    byte_offsets = [
        0,
        *(span[name] for span in spans for name in ("start", "end")),
        len(text),
    ]
    parts = [text[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]
    char_offsets = np.cumsum(
        [len(part.decode(errors="replace")) for part in parts]
    ).tolist()
    output_parts, has_newline = [], False
    for i, part in enumerate(parts):
        content = b"" if i % 2 else part.strip()
        before, _, after = part.partition(content) if content else (part, b"", b"")
        has_newline = has_newline or b"\n" in before
        if content:
            separator = (
                before
                if i == 0
                else b"" if not output_parts else b"\n" if has_newline else b" "
            )
            output_parts += [separator, content, after if i == len(parts) - 1 else b""]
            has_newline = b"\n" in after
    removed_words = sum(len(part.split()) for part in parts[1::2])
    return (
        b"".join(output_parts),
        removed_words,
        list(zip(char_offsets[:-1:2], char_offsets[1::2], strict=True)),
    )
