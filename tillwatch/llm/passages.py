"""Word-for-word repeats that begin or end inside a paragraph, where comparing paragraphs cannot see them.

Every window of words is filed under its MinHash: the smallest hash among the long shingles in it. Equal
windows have the same one, and neighbouring windows mostly do, so a text becomes a few runs of windows
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A run that equals the first one under its MinHash is a repeat
as a whole. Only where the runs differ are their single windows compared. No repeated window is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, min_by

from tillwatch.llm.support.arrays import (
    sizes_to_bounds,
    find_run_starts,
    concat_ranges,
    row_indices,
    to_lists,
    to_struct,
)
from tillwatch.llm.support.banding import DOCUMENT_KEY, version, join_document_texts
from tillwatch.llm.support.words import Words
from tillwatch.llm.support.workers import (
    Batches,
    map_batches,
    apply_text_udf,
    iter_slices,
)
from tillwatch.operators.joins import salted_join
from tillwatch.sources.workspace import MaterializeFn

_SPAN_SCHEMA = "content long, start int, end int"


def find_repeated_windows(
    docs: DataFrame, length: int, materialize: MaterializeFn
) -> DataFrame:
    """Return byte spans (`DOCUMENT_KEY`, `start`, `end`) covering `length`-word windows seen in an earlier document."""
    runs = materialize(_find_shared_runs(docs, length, materialize))
    span_cols = [*DOCUMENT_KEY, "start", "end"]
    unresolved_runs = join_document_texts(
        runs.filter(~col("is_repeat")).select(span_cols), docs, materialize
    )
    schema = f"doc_id long, version long, {_SPAN_SCHEMA}, is_repeat boolean"
    windows = materialize(
        map_batches(unresolved_runs, partial(_extract_windows, length=length), schema)
    )

    candidates = windows.filter(~col("is_repeat"))
    doc_ranges = candidates.groupBy("content").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared_windows = salted_join(
        candidates, doc_ranges.filter(col("first_doc") != col("last_doc")), "content"
    )
    duplicates = shared_windows.filter(col("doc_id") != col("first_doc")).select(
        span_cols
    )
    return duplicates.union(windows.filter("is_repeat").select(span_cols)).union(
        runs.filter("is_repeat").select(span_cols)
    )


def _find_shared_runs(
    docs: DataFrame, length: int, materialize: MaterializeFn
) -> DataFrame:
    """Return runs that duplicate the first in their MinHash bucket (`is_repeat`) or may overlap another run."""
    runs = apply_text_udf(
        partial(_extract_runs, length=length),
        f"array<struct<min_hash long, {_SPAN_SCHEMA}>>",
        "text",
    )
    runs = materialize(docs.select("doc_id", version(), runs.alias("runs"))).select(
        *DOCUMENT_KEY, inline("runs")
    )
    buckets = runs.groupBy("min_hash").agg(
        F.min("doc_id").alias("first_doc"),
        min_by("content", "doc_id").alias("first_content"),
        (F.min("doc_id") != F.max("doc_id")).alias("shared"),
        (F.min("content") != F.max("content")).alias("varies"),
    )
    is_repeat = (col("content") == col("first_content")) & (
        col("doc_id") != col("first_doc")
    )
    runs = salted_join(runs, buckets.filter("shared"), "min_hash").filter(
        is_repeat | col("varies")
    )
    return runs.select(*DOCUMENT_KEY, "start", "end", is_repeat.alias("is_repeat"))


def _extract_runs(texts: pa.Array, length: int) -> pa.Array:
    words = Words(texts)
    shingle_size = max(1, 2 * length // 5)
    counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
    windows = concat_ranges(words.bounds[:-1], counts)
    bounds = sizes_to_bounds(counts)
    shingle_hashes = words.phrase_hashes(
        np.arange(len(words.codes) - shingle_size + 1), shingle_size
    )
    min_hashes = _sliding_minimum(shingle_hashes, length - shingle_size + 1)[windows]
    run_starts = find_run_starts(min_hashes, bounds)
    starts = windows[run_starts]
    lengths = np.diff(run_starts, append=len(windows)) + length - 1
    content_hashes = words.phrase_hashes(starts, lengths)
    runs = to_struct(
        min_hash=min_hashes[run_starts],
        content=content_hashes,
        **words.spans(starts, lengths),
    )
    return to_lists(runs, np.searchsorted(run_starts, bounds))


def _extract_windows(batches: Batches, length: int) -> Batches:
    """Yield the sliding windows within each text's `stretches`.

    Windows found in an earlier document of the same batch are resolved locally: they are marked `is_repeat` and
    merged if adjacent. A passage shared by many documents is therefore shuffled only once per batch.
    """
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in iter_slices(full_batch["text"])
    ):
        words = Words(batch["text"])
        starts, lengths, bounds = words.stretches(batch["stretches"])
        starts, rows = concat_ranges(starts, lengths - length + 1), np.repeat(
            row_indices(bounds), lengths - length + 1
        )
        doc_ids, versions = (
            batch[name].to_numpy().astype(np.int64)[rows] for name in DOCUMENT_KEY
        )
        content_hashes = words.phrase_hashes(starts, length)
        _, first_indices, inverse = np.unique(
            content_hashes, return_index=True, return_inverse=True
        )
        first_docs = doc_ids[first_indices]
        np.minimum.at(first_docs, inverse, doc_ids)
        is_repeat = doc_ids > first_docs[inverse]

        continues_run = (
            is_repeat[1:]
            & is_repeat[:-1]
            & (np.diff(starts) == 1)
            & (np.diff(rows) == 0)
        )
        run_starts = np.flatnonzero(np.append(True, ~continues_run))
        spans = words.spans(
            starts[run_starts], np.diff(run_starts, append=len(starts)) + length - 1
        )
        columns = {
            "doc_id": doc_ids[run_starts],
            "version": versions[run_starts],
            "content": content_hashes[run_starts],
        }
        yield pa.record_batch({**columns, **spans, "is_repeat": is_repeat[run_starts]})


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
