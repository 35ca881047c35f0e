"""Match menu items to their most likely catalogue products without pairwise comparison.

Each description is hashed into signatures, such as a word bigram combined with the brand. The model maps
each signature to its most frequent product and a reliability score, and items are matched by a weighted
vote of their signatures. Each signature joins to at most one model row, so cost scales with text length
rather than with the number of similar products.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    exp,
    explode,
    lit,
    log1p,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.columns import ColumnOrName, all_not_null, is_true, sums
from tillwatch.functions.text import (
    extract_first_size,
    normalize_text,
    parse_package_size,
    word_bigrams,
    words,
)
from tillwatch.operators.joins import salted_join
from tillwatch.plans.menu_items import ITEM_ID, get_catalogue_details
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.parquet_tables import store_table
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import resolve_output_folder

# Weight of a catalogue entry relative to one link. It is higher because links are sometimes wrong.
_CATALOGUE_WEIGHT = 4
# Signatures below this reliability are too generic to identify a single product.
_MIN_RELIABILITY = 0.1


def _normalize_items(items: DataFrame) -> DataFrame:
    attributes = {
        "words": words("name"),
        "brand": normalize_text("brand"),
        "size": extract_first_size("unit", "name"),
    }
    return items.withColumns(attributes).withColumn("size", parse_package_size("size"))


def _normalize_catalogue(catalogue: DataFrame) -> DataFrame:
    tokenized = catalogue.withColumn(
        "words", words("catalogue_brand", "catalogue_name")
    )
    return tokenized.withColumnsRenamed(
        {"catalogue_brand": "brand", "catalogue_size": "size"}
    )


def _build_signatures(
    descriptions: DataFrame, *passthrough_cols: ColumnOrName
) -> DataFrame:
    """Return one row per description and `signature`, a 64-bit hash.

    Bigrams are hashed alone and with the brand, the size or both. Unigrams, which still match when an adjacent
    word is misspelt, are hashed only with both.
    """
    ngrams = array_union("words", word_bigrams("words"))
    is_bigram = col("piece").contains(" ")

    def hash_ngram(*attributes: str) -> Column:
        return when(all_not_null("piece", *attributes), xxhash64("piece", *attributes))

    bigram_hashes = (
        when(is_bigram, hash_ngram(*attributes))
        for attributes in ((), ("brand",), ("size",))
    )
    signatures = explode(array(*bigram_hashes, hash_ngram("brand", "size")))
    return (
        descriptions.withColumn("piece", explode(ngrams))
        .select(*passthrough_cols, signatures.alias("signature"))
        .filter(all_not_null("signature"))
    )


def _top_product_by(weight_col: str) -> Column:
    return min_by("product_id", struct(-col(weight_col), "product_id"))


def train_matcher(linked_items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Learn a `product_id` and `reliability` per `signature` from linked items and `get_catalogue_details` output."""
    item_signatures = _build_signatures(
        _normalize_items(linked_items), "product_id", lit(1).alias("weight")
    )
    catalogue_signatures = _build_signatures(
        _normalize_catalogue(catalogue),
        "product_id",
        lit(_CATALOGUE_WEIGHT).alias("weight"),
    )
    return (
        item_signatures.union(catalogue_signatures)
        .groupBy("signature", "product_id")
        .agg(*sums("weight"))
        .groupBy("signature")
        .agg(
            _top_product_by("weight").alias("product_id"),
            (F.max("weight") / (F.sum("weight") + 1)).alias("reliability"),
        )
        .filter(col("reliability") >= _MIN_RELIABILITY)
    )


def predict_product_matches(
    items: DataFrame, model: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each item's `proposed_product_id` and `match_score`, along with `passthrough_cols`.

    Both are null if no signature matches. The score is high when the top product has both a large vote
    total and a large share of the votes.
    """
    # Squaring lets one reliable signature outweigh several weak ones. Decimals make the sum order-independent.
    vote = (-log1p(-F.pow("reliability", 2))).cast("decimal(8,6)")
    score = (1 - exp(-F.max("votes"))) * F.max("votes") / F.sum("votes")
    predictions = (
        salted_join(
            _build_signatures(_normalize_items(items), ITEM_ID), model, "signature"
        )
        .groupBy(ITEM_ID, "product_id")
        .agg(F.sum(vote).alias("votes"))
        .groupBy(ITEM_ID)
        .agg(
            _top_product_by("votes").alias("proposed_product_id"),
            score.alias("match_score"),
        )
    )
    return items.join(predictions, ITEM_ID, "left").select(
        *predictions.columns, *passthrough_cols
    )


def item_product_matcher(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on earlier links, save the model, and propose a product for unlinked and newly linked items.

    `recorded_product_id` is the currently linked product, so a different proposal suggests the link needs review.
    """
    tables = open_tables(spark, source)
    product_ids = tables["products"].select(
        "product_id", col("product_id").alias("recorded_product_id")
    )
    items = salted_join(
        tables["imported_products"],
        product_ids,
        "product_id",
        "left",
        spread_by=[ITEM_ID],
    )
    is_training = (col("link_date_filled") < settings.current_start) & all_not_null(
        "recorded_product_id"
    )
    model = train_matcher(
        items.filter(is_training),
        get_catalogue_details(tables["products"], tables["brands"]),
    )
    saved_model = store_table(
        model, resolve_output_folder(spark, output_dir, "product_match_model")
    )
    return predict_product_matches(
        items.filter(~is_true(is_training)), saved_model, "recorded_product_id"
    )
