"""Cluster similar text spans with MinHash LSH, without enumerating the pairs in each bucket.

1. Identical shingle sets are deduplicated into one unit, so exact duplicates add no further cost.
2. Each unit is compared only with its lead: the most central unit of its buckets, which in a near-duplicate cluster
   is the original or closest to it. This connects most of a cluster with one comparison per member.
3. Only buckets that still contain multiple components can have undiscovered links. In those, every cross-component
   candidate pair is compared, in tiles of bounded size (see `tiles`).

The resulting clusters match those from comparing every candidate pair, and no bucket is truncated.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    inline,
    mode,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    xxhash64,
)

from tillwatch.llm.support.arrays import from_binary, from_lists, to_lists
from tillwatch.llm.support.graph import components
from tillwatch.llm.support.shingles import intersection_union_sizes, build_shingle_sets
from tillwatch.llm.support.similarity import SimilarityConfig
from tillwatch.llm.support.tiles import links_between_components
from tillwatch.llm.support.words import Words
from tillwatch.llm.support.workers import Batches, map_batches, apply_text_udf
from tillwatch.operators.joins import broadcast_stored_if_small, salted_join
from tillwatch.sources.workspace import MaterializeFn

DOCUMENT_KEY = ["doc_id", "version"]


def version() -> Column:
    """Return a content hash that distinguishes different texts with the same `doc_id`."""
    return xxhash64("text").alias("version")


def join_document_texts(
    spans: DataFrame, docs: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Group the materialized `spans` by `DOCUMENT_KEY` into `stretches` and join each document's `text` once.

    When few documents have spans, a broadcast semi join avoids shuffling the other documents' texts.
    """
    doc_ids = broadcast_stored_if_small(materialize(spans.select("doc_id").distinct()))
    texts = docs.join(doc_ids, "doc_id", "left_semi").select(
        "doc_id", version(), "text"
    )
    span_list = collect_list(struct(spans.drop(*DOCUMENT_KEY).columns)).alias(
        "stretches"
    )
    return (
        spans.groupBy(DOCUMENT_KEY)
        .agg(span_list)
        .join(texts.dropDuplicates(DOCUMENT_KEY), DOCUMENT_KEY)
    )


def assign_first_doc(
    spans: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Add `first_doc` to each span: the smallest `doc_id` in its connected component.

    `spans` must be materialized and contain `DOCUMENT_KEY`, each span's `start` and `end` byte offsets, and its
    signature columns. A span with a null `fingerprint` is never linked.
    """
    location = struct(*DOCUMENT_KEY, "start", "end")
    units = spans.dropna(subset="fingerprint").groupBy("fingerprint")
    units = units.agg(
        F.min(location).alias("place"),
        first("bands").alias("bands"),
        first("sketch").alias("sketch"),
    )
    units = materialize(
        units.select(monotonically_increasing_id().alias("unit"), "*", "place.*").drop(
            "place"
        )
    )
    candidates = materialize(
        _with_shingles(
            materialize(_find_lsh_candidates(units, similarity, materialize)),
            docs,
            similarity,
            materialize,
        )
    )

    links = materialize(_links_to_leads(candidates, similarity))
    unresolved = _find_unresolved_members(
        _with_component(candidates, components(links, materialize)), similarity
    )
    links = links.union(
        links_between_components(unresolved, candidates, similarity, materialize)
    )

    units = _with_component(
        units.select("unit", "fingerprint", "doc_id"), components(links, materialize)
    )
    first_docs = salted_join(
        units,
        units.groupBy("component").agg(F.min("doc_id").alias("first_doc")),
        "component",
    )
    joined = salted_join(
        spans, first_docs.select("fingerprint", "first_doc"), "fingerprint", "left"
    )
    return joined.withColumn("first_doc", coalesce("first_doc", "doc_id"))


def _find_lsh_candidates(
    units: DataFrame, similarity: SimilarityConfig, materialize: MaterializeFn
) -> DataFrame:
    """Return the units with enough shared `buckets`, each with the `lead` to compare it against.

    A bucket's centre is the member with the largest total size of shared buckets (`company`). A unit's lead is the
    most frequent centre of its buckets other than itself, or null if it is the centre of all of them.
    """
    unit_buckets = units.select("unit", explode("bands").alias("bucket"))
    shared_buckets = salted_join(
        unit_buckets,
        unit_buckets.groupBy("bucket").count().filter(col("count") > 1),
        "bucket",
    )
    colliding = shared_buckets.groupBy("unit").agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
    )
    colliding = materialize(colliding.filter(size("buckets") >= similarity.collisions))

    members = colliding.select("unit", "company", explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.max(struct("company", "unit"))["unit"].alias("centre")
    )
    lead = mode(nullif("centre", "unit"), deterministic=True).alias("lead")
    by_unit = salted_join(members, centres, "bucket").groupBy("unit", "company")
    return by_unit.agg(collect_list("bucket").alias("buckets"), lead).join(
        units.drop("bands", "fingerprint"), "unit"
    )


def _with_shingles(
    units: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    def compute_shingles(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = Words(texts)
        starts, lengths, bounds = words.stretches(spans)
        return to_lists(
            to_lists(
                *build_shingle_sets(words, starts, lengths, similarity.shingle_words)
            ),
            bounds,
        )

    shingles = apply_text_udf(
        compute_shingles,
        "array<array<long>>",
        "text",
        arrays_zip("stretches.start", "stretches.end"),
    )
    shingled = join_document_texts(units, docs, materialize).select(
        "stretches", shingles.alias("shingles")
    )
    shingled = shingled.select(inline(arrays_zip("stretches", "shingles"))).select(
        "stretches.*", "shingles"
    )
    return shingled.drop("start", "end")


def _links_to_leads(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    leads = candidates.select("unit", "sketch", "shingles").toDF(
        "lead", "lead_sketch", "lead_shingles"
    )
    pairs = salted_join(candidates.drop("buckets", "company"), leads, "lead")
    return map_batches(
        pairs,
        partial(_verify_lead_pairs, similarity=similarity),
        "unit long, other long",
    )


def _verify_lead_pairs(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for pairs in batches:
        sketches = (
            from_binary(pairs[name])[0].view(np.uint64)
            for name in ("sketch", "lead_sketch")
        )
        is_match = similarity.passes_screen(
            *(sketch.reshape(len(pairs), -1) for sketch in sketches)
        )
        shingle_sets = (
            from_lists(pairs[name]) for name in ("shingles", "lead_shingles")
        )
        unit_sets, lead_sets = (
            np.split(values.to_numpy(), bounds[1:-1]) for values, bounds in shingle_sets
        )
        for i in np.flatnonzero(is_match).tolist():
            is_match[i] = similarity.is_reached(
                *intersection_union_sizes(unit_sets[i], lead_sets[i])
            )
        yield pairs.select(["unit", "lead"]).filter(is_match).rename_columns(
            ["unit", "other"]
        )


def _with_component(units: DataFrame, unit_components: DataFrame) -> DataFrame:
    return units.join(unit_components, "unit", "left").withColumn(
        "component", coalesce("component", "unit")
    )


def _find_unresolved_members(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that contain multiple components.

    Buckets whose centres are in the same component form a `neighbourhood`. They tend to have the same members,
    so grouping them shuffles each member's shingles once instead of once per band.
    """
    members = candidates.select(
        "unit", "company", "component", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.max(struct("company", "component"))["component"].alias("neighbourhood"),
        (F.min("component") != F.max("component")).alias("is_mixed"),
    )
    members = salted_join(members, buckets.filter("is_mixed"), "bucket")
    members = members.groupBy("unit", "component").agg(
        collect_list("bucket").alias("buckets"),
        collect_set("neighbourhood").alias("neighbourhood"),
    )
    members = members.filter(size("buckets") >= similarity.collisions)
    return members.withColumn("neighbourhood", explode("neighbourhood"))
