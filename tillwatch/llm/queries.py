"""Queries that run each operator on a full corpus table with production parameters.

The corpus folder contains `documents.parquet`, `labels.parquet`, `embeddings.parquet` and `conversations.parquet`.
Vocabularies are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
Models exclude one fold of the documents from training and flag it as `held_out` for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    raise_error,
    sha2,
    size,
    struct,
    to_json,
)

from tillwatch.llm.byte_bpe import encode_and_decode
from tillwatch.llm.chat import rotate_perspectives
from tillwatch.llm.language_id import identify_language, learn_prototypes
from tillwatch.llm.language_model import score_texts, train_language_model
from tillwatch.llm.near_duplicates import near_duplicate_groups
from tillwatch.llm.neighbours import nearest_neighbours
from tillwatch.llm.packing import assemble_sequences, pack_pieces, tokenized_pieces
from tillwatch.llm.quality import learn_quality, score_quality
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.top_k import top_inner_products
from tillwatch.operators.joins import estimate_size_bytes, salted_join
from tillwatch.sources.files import Location, join_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
_MIN_PARTITION_BYTES = 2 * 1024 * 1024


def read_corpus_table(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def repartition_small_table(docs: DataFrame) -> DataFrame:
    """Repartition a small table with few files across cores. Spark would use one task, ignoring per-row cost."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = -(-estimate_size_bytes(docs) // _MIN_PARTITION_BYTES)
    if num_partitions > 64 * cores or len(docs.inputFiles()) >= min(
        num_partitions, cores
    ):
        return docs
    return docs.repartition(min(num_partitions, cores))


def _read_documents(spark: SparkSession, folder: Location) -> DataFrame:
    return repartition_small_table(read_corpus_table(spark, folder, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. The hash is stable across systems; a null id matches no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packing_layout(docs: DataFrame, tokenizer_dir: Location | None = None) -> DataFrame:
    """Assign each piece of `docs` a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    return pack_pieces(_build_pieces(docs, tokenizer_dir).drop("ids"))


def training_sequences(
    docs: DataFrame, layout: DataFrame, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Build each sequence's token `ids` and piece `offsets` from `docs` and their `packing_layout`.

    The join key includes the document id, piece number and checksum, so rows with null or duplicate ids get the
    correct tokens. The query fails if the layout contains pieces that `docs` does not produce.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    pieces = (
        _build_pieces(docs, tokenizer_dir)
        .select(join_key, "ids")
        .dropDuplicates(["key"])
    )
    joined = salted_join(
        layout.select(join_key, "sequence_id", "offset"), pieces, "key", "left"
    )
    ids = coalesce(
        "ids",
        raise_error(
            lit("the layout was made from other documents or another vocabulary")
        ),
    )
    return assemble_sequences(joined.withColumn("ids", ids))


def _build_pieces(docs: DataFrame, tokenizer_dir: Location | None) -> DataFrame:
    pieces = tokenized_pieces(
        docs, _vocabulary_path(tokenizer_dir, WORD_TOKENIZER), by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_documents(
    spark: SparkSession, folder: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return packing_layout(_read_documents(spark, folder), tokenizer_dir)


def duplicate_documents(spark: SparkSession, folder: Location) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(_read_documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: Location) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document, and report what was removed."""
    return remove_repeats(_read_documents(spark, folder).select("doc_id", "text"))


def document_likelihoods(spark: SparkSession, folder: Location) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.lexicon.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_round_trip(
    spark: SparkSession, folder: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for verifying the token ids and decoded text."""
    return encode_and_decode(
        _read_documents(spark, folder), _vocabulary_path(tokenizer_dir, BYTE_RANKS)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_matches(spark: SparkSession, folder: Location) -> DataFrame:
    """For every 50th vector, return the five other vectors with the highest integer inner product."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def nearest_vectors(spark: SparkSession, folder: Location) -> DataFrame:
    """For every 100th vector, return its ten approximate nearest neighbours, excluding itself."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def chat_examples(spark: SparkSession, folder: Location) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on."""
    return rotate_perspectives(read_corpus_table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: Location) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = _read_documents(spark, folder).withColumn("held_out", in_fold(2, 4))
    prototypes = learn_prototypes(docs.filter(~col("held_out")))
    return identify_language(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: Location) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = _read_documents(spark, folder).withColumn("held_out", in_fold(1, 3))
    model = learn_quality(
        docs, read_corpus_table(spark, folder, "labels").filter(~in_fold(1, 3))
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def _vocabulary_path(tokenizer_dir: Location | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
