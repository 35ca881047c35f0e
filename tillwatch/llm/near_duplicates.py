"""Group near-duplicate documents using MinHash banding, odd sketches and exact verification.

Banding generates candidate pairs. A parity bitmap built from the same MinHash samples estimates each pair's
similarity with one XOR and a popcount. Pairs that pass this filter are verified against their full shingle
sets, so there are no false positives, and the false negative rate is bounded by `SimilarityConfig.recall`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, octet_length, struct, to_json, when

from tillwatch.llm.support.arrays import to_struct
from tillwatch.llm.support.banding import DOCUMENT_KEY, assign_first_doc, version
from tillwatch.llm.support.shingles import build_shingle_sets
from tillwatch.llm.support.similarity import SIGNATURE_SCHEMA, SimilarityConfig
from tillwatch.llm.support.words import Words
from tillwatch.llm.support.workers import apply_text_udf
from tillwatch.operators.joins import broadcast_stored_if_small
from tillwatch.sources.workspace import scratch, written


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Documents are compared on the distinct shingles of their full `text`, with A-Z lowercased; a text shorter than a
    shingle counts as one shingle. `component_id` is the smallest `doc_id` in the connected component, and that
    document is marked `kept`. Rows with no words, null text or a null id never match and are always kept. Rows that
    share an id are each evaluated on their own text and never dropped in favour of each other. Other columns are
    ignored.
    """
    return _find_duplicate_groups(docs, similarity).drop("version")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` marks as `kept`, with all their columns.

    Rows with the same id and text are deduplicated to the one whose JSON sorts first. Rows with a null id or
    no words are always retained.
    """
    groups = _find_duplicate_groups(docs, similarity)
    keyed = docs.select("doc_id", version(), struct("*").alias("row"))
    canonical_docs = groups.filter(
        col("kept") & col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    duplicate_keys = written(
        canonical_docs.groupBy(DOCUMENT_KEY)
        .count()
        .filter(col("count") > 1)
        .select(DOCUMENT_KEY)
    )
    excluded_keys = (
        groups.filter(~col("kept")).select(DOCUMENT_KEY).union(duplicate_keys)
    )
    deduped = keyed.join(
        broadcast_stored_if_small(excluded_keys), DOCUMENT_KEY, "left_anti"
    )
    if not duplicate_keys.isEmpty():
        duplicates = keyed.join(
            broadcast_stored_if_small(duplicate_keys), DOCUMENT_KEY, "left_semi"
        )
        deduped = deduped.unionByName(
            duplicates.groupBy(DOCUMENT_KEY).agg(
                min_by("row", to_json("row")).alias("row")
            )
        )
    return deduped.select("row.*")


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        shingle_sets = build_shingle_sets(
            words, words.bounds[:-1], np.diff(words.bounds), similarity.shingle_words
        )
        return to_struct(
            n_shingles=np.diff(shingle_sets.bounds),
            **similarity.signatures(shingle_sets),
        )

    docs = docs.select("doc_id", "text")
    signature = apply_text_udf(
        compute_signatures, f"n_shingles long, {SIGNATURE_SCHEMA}", "text"
    ).alias("signature")
    doc_spans = docs.select(
        "doc_id",
        version(),
        lit(0).alias("start"),
        octet_length("text").alias("end"),
        signature,
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    doc_spans = doc_spans.select(*DOCUMENT_KEY, "start", "end", "signature.*")
    with scratch(docs.sparkSession) as materialize:
        signatures = materialize(
            doc_spans.withColumn("fingerprint", when(is_eligible, col("fingerprint")))
        )
        grouped = assign_first_doc(signatures, docs, similarity, materialize)
        is_canonical = col("doc_id").eqNullSafe(col("first_doc")).alias("kept")
        return written(
            grouped.select(
                *DOCUMENT_KEY,
                "n_shingles",
                col("first_doc").alias("component_id"),
                is_canonical,
            )
        )
