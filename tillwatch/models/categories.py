"""Naive Bayes classifier that predicts a menu item's catalogue category from store-provided text.

The model is a table of counts per token and category. Training is one aggregation and scoring is one join,
so the vocabulary never has to fit on a single machine.
"""

import math
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    explode_outer,
    get,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.functions.columns import all_not_null, is_true
from tillwatch.functions.text import normalize_text, words
from tillwatch.operators.joins import broadcast_if_small, fits_broadcast, salted_join
from tillwatch.plans.menu_items import ITEM_ID
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.parquet_tables import store_table
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import resolve_output_folder

_CATEGORICAL_COLUMNS = ("category", "product_type", "unit")
# Added to every training item, so its counts give the number of items per category.
_BIAS_TOKEN = ""
# Tokens are correlated, so scores are divided by this temperature to keep confidence calibrated.
_TEMPERATURE = 3
MAX_CATEGORIES = 1000


def _extract_tokens() -> Column:
    """Return an item's distinct tokens: the words in its name and one token per categorical column."""
    categorical_tokens = (
        concat(lit(f"{column}="), normalize_text(column))
        for column in _CATEGORICAL_COLUMNS
    )
    return array_union(array_compact(array(*categorical_tokens)), words("name"))


def train_category_model(items: DataFrame, label: str) -> DataFrame:
    """Count items per token (`clue`) and `label`. Models trained on disjoint items can be merged by summing counts."""
    token = explode(concat(array(lit(_BIAS_TOKEN)), _extract_tokens()))
    return (
        items.select(token.alias("clue"), col(label).alias("label"))
        .groupBy("clue", "label")
        .count()
    )


def _compute_priors(model: DataFrame) -> dict[str, float]:
    """Return each category's prior probability, sorted by name. Each category adds a column to the query plan."""
    label_counts = dict(
        model.filter(col("clue") == _BIAS_TOKEN)
        .select("label", "count")
        .take(MAX_CATEGORIES + 1)
    )
    if len(label_counts) > MAX_CATEGORIES:
        raise ValueError(f"the catalogue has more than {MAX_CATEGORIES} categories")
    return {
        label: label_counts[label] / sum(label_counts.values())
        for label in sorted(label_counts)
    }


def _log_odds(label: str, prior: float) -> Column:
    """Aggregate a token's rows into its weight for one category, smoothed with the prior as a pseudocount."""
    return log1p(F.sum(when(col("label") == label, col("count")).otherwise(0)) / prior)


def _category_score(place: int, prior: float) -> Column:
    """Aggregate an item's rows into its score for the category at index `place` of `weights`."""
    return (math.log(prior) + zeroifnull(F.sum(col("weights")[place]))) / _TEMPERATURE


def predict_categories(
    items: DataFrame, model: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each item's `predicted_category` and `confidence`, along with `passthrough_cols`.

    Both are null if the model is empty. The weights are broadcast if they are small enough.
    """
    priors = _compute_priors(model)
    weights = model.groupBy("clue").agg(
        array(*starmap(_log_odds, priors.items())).alias("weights")
    )
    weights = weights if fits_broadcast(weights) else broadcast_if_small(weights)
    scores = array(*starmap(_category_score, enumerate(priors.values()))).cast(
        "array<double>"
    )
    top_label = get(
        lit(list(priors)).cast("array<string>"),
        array_position("scores", col("top")).cast("int") - 1,
    )
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - col("top"))
    )
    # Give each item without tokens a unique placeholder that matches nothing, to avoid skew on null join keys.
    tokens = items.select(
        ITEM_ID, *passthrough_cols, explode_outer(_extract_tokens()).alias("clue")
    )
    tokens = tokens.withColumn("clue", coalesce("clue", concat(lit("#"), ITEM_ID)))
    return (
        salted_join(tokens, weights, "clue", "left")
        .groupBy(ITEM_ID, *passthrough_cols)
        .agg(scores.alias("scores"))
        .withColumn("top", array_max("scores"))
        .select(
            ITEM_ID,
            top_label.alias("predicted_category"),
            try_divide(lit(1), normalizer).alias("confidence"),
            *passthrough_cols,
        )
    )


def item_category_model(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    held_out_days: int = 30,
) -> DataFrame:
    """Train on items linked before the holdout period, save the model, and predict categories for all other items.

    `actual_category` is the linked product's category, if any, and is included for evaluation.
    """
    tables = open_tables(spark, source)
    labels = tables["products"].select(
        "product_id", col("category").alias("actual_category")
    )
    items = salted_join(
        tables["imported_products"], labels, "product_id", "left", spread_by=[ITEM_ID]
    )
    is_training = (
        col("link_date_filled") < settings.days_ago(held_out_days)
    ) & all_not_null("actual_category")
    model = train_category_model(items.filter(is_training), "actual_category")
    saved_model = store_table(
        model, resolve_output_folder(spark, output_dir, "category_model")
    )
    return predict_categories(
        items.filter(~is_true(is_training)), saved_model, "actual_category"
    )
