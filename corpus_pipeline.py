"""Convert raw documents to training sequences in five stages, each of which writes a Parquet table.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the previous stage's output and the corpus folder. All but the last preserve the input columns.
Rows with null ids are processed like any other, duplicate rows pass through until the near-duplicate stage
deduplicates them, and empty input produces empty output. The last stage computes the packing layout; the CLI then
writes the token ids to the `sequences` table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillwatch import build_session
from tillwatch.llm.language_id import identify_language, learn_prototypes
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.quality import learn_quality, score_quality
from tillwatch.llm.queries import (
    read_corpus_table,
    in_fold,
    repartition_small_table,
    packing_layout,
    training_sequences,
)
from tillwatch.llm.repeats import remove_repeats
from tillwatch.sources.files import Location, join_path
from tillwatch.sources.parquet_tables import store_table
from tillwatch.sources.workspace import resolve_output_folder

# Cosine similarity noise is about 0.02, so the top language must score well above that and lead the runner-up by 0.02.
LEAST_LANGUAGE_SCORE = 0.1
LEAST_LANGUAGE_MARGIN = 0.02


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Drop texts that are null, contain no letters, match no language in `lang`, or are ambiguous between two.

    If there are no language labels to train on, return the input unchanged.
    """
    prototypes = learn_prototypes(docs.filter(~in_fold(2, 4)))
    if not prototypes.languages:
        return docs
    is_confident = (col("score") >= LEAST_LANGUAGE_SCORE) & (
        col("margin") >= LEAST_LANGUAGE_MARGIN
    )
    return (
        identify_language(_nest_doc_columns(docs), prototypes)
        .filter(is_confident)
        .select("row.*")
    )


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table. Null text is treated as empty.

    If either class has no training examples, return the input unchanged.
    """
    model = learn_quality(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    )
    if not model.classes:
        return docs
    return (
        score_quality(_nest_doc_columns(docs), model)
        .filter(col("predicted") == 1)
        .select("row.*")
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Remove passages found in an earlier document, update `n_chars`, and drop documents that become empty."""
    has_removals = col("removed_words") > 0
    cleaned_df = remove_repeats(_nest_doc_columns(docs)).filter(
        ~has_removals | (col("text") != "")
    )
    n_chars = when(has_removals, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Assign each document piece to an offset in a 2,048-token sequence. Null text is treated as empty."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Run all stages on the `documents` table. Each writes a table named after the stage, which the next one reads."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_folder = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = store_table(
            stage(spark, repartition_small_table(docs), sf_dir),
            join_path(output_folder, name),
        )
    return docs


def write_training_sequences(spark: SparkSession, output_dir: Location) -> DataFrame:
    """Write the `sequences` table of training token ids, using the packing layout from a completed `run`."""
    docs, layout = (
        spark.read.parquet(join_path(output_dir, name)) for name, _ in STAGES[-2:]
    )
    return store_table(
        training_sequences(repartition_small_table(docs), layout),
        join_path(output_dir, "sequences"),
    )


def _nest_doc_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with columns added by an operator."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "corpus", help="folder or URI that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder or URI for the stages' tables")
    options = parser.parse_args()
    session = build_session()
    run(session, options.corpus, options.output)
    write_training_sequences(session, options.output)
