"""Logistic regression that predicts whether a link will be undone, using features known at link time."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    concat_ws,
    floor,
    get,
    size,
)

from tillwatch.functions.amounts import safe_divide
from tillwatch.functions.columns import all_not_null, min_aggs
from tillwatch.functions.text import parse_package_size, words
from tillwatch.operators.joins import salted_join
from tillwatch.plans.link_log import (
    LINK,
    LOGGED_AT,
    LOG_ITEM_ID,
    LOG_PRODUCT_ID,
    is_automatic_user,
    flag_undone_links,
    select_user_names,
)
from tillwatch.plans.menu_items import ITEM_ID, catalogue_size
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.tables import Source, Tables, open_tables
from tillwatch.sources.workspace import checkpoint, resolve_output_folder

UNLINK_HORIZON = timedelta(days=14)

_LINK_KEYS = (LOG_ITEM_ID, LOG_PRODUCT_ID, LOGGED_AT)
_FEATURES = (
    "linker",
    "automatic",
    "name_fit",
    "opens_alike",
    "same_size",
    "categories",
)
_NUM_HASHED_FEATURES = 2**12


def build_link_features(tables: Tables, settings: Settings) -> DataFrame:
    """Build the features and the `undone` label for every logged link between a known item and product.

    To avoid leakage, the features use no later events and no item columns that linking or flagging modifies.
    """
    events = tables["link_events"]
    links = (
        events.filter((col("action") == LINK) & all_not_null(*_LINK_KEYS))
        .groupBy(*_LINK_KEYS)
        .agg(*min_aggs("userid"))
    )
    items = tables["imported_products"].select(
        col(ITEM_ID).alias(LOG_ITEM_ID),
        "name",
        "product_type",
        "unit",
        "predicted_category_id",
    )
    products = tables["products"].select(
        col("product_id").alias(LOG_PRODUCT_ID),
        "category",
        words("product").alias("product_words"),
        catalogue_size().alias("product_size"),
    )
    word_overlap = safe_divide(
        size(array_intersect("product_words", "item_words")), size("product_words")
    )
    return (
        salted_join(
            salted_join(
                flag_undone_links(links, events, UNLINK_HORIZON), items, LOG_ITEM_ID
            ),
            products,
            LOG_PRODUCT_ID,
        )
        .join(select_user_names(tables["app_users"]), "userid", "left")
        .withColumn("item_words", words("name", "product_type"))
        .select(
            *_LINK_KEYS,
            "undone",
            col("userid").alias("linker"),
            is_automatic_user(settings).alias("automatic"),
            # Fraction of the product's words found in the item text, bucketed in steps of 20%.
            floor(word_overlap * 5).alias("name_fit"),
            array_contains("item_words", get("product_words", 0)).alias("opens_alike"),
            (parse_package_size("unit") == col("product_size")).alias("same_size"),
            concat_ws("/", "predicted_category_id", "category").alias("categories"),
        )
    )


def _with_feature_vector(links: DataFrame) -> DataFrame:
    feature_cols = list(_FEATURES)
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    return hasher.transform(links)


def train_unlink_risk_model(links: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the output of `build_link_features`.

    Links with identical features and label become one weighted example, so iteration cost does not grow with the log.
    One featureless example per class acts as a prior, so training succeeds even if the log has no links.
    """
    prior = create_literal_df(links.sparkSession, [(True,), (False,)], "undone boolean")
    examples = checkpoint(
        links.unionByName(prior, allowMissingColumns=True)
        .groupBy(*_FEATURES, col("undone").cast("double").alias("label"))
        .count()
    )
    # Without standardization all features are regularized equally, shrinking users with few links towards the mean.
    regression = LogisticRegression(
        weightCol="count", regParam=0.001, standardization=False, maxIter=30, tol=1e-4
    )
    return regression.fit(_with_feature_vector(examples))


def score_links(links: DataFrame, model_path: str) -> DataFrame:
    """Add a `risk` column to the output of `build_link_features` using a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(links)
    )
    return scored.select(
        *links.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def unlink_risk_model(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    scored_days: int = 30,
) -> DataFrame:
    """Train and save the unlink risk model, then score recent links so the audit can prioritize the riskiest.

    The training window ends early enough for all of its labels to be known before the first scored link.
    """
    links = checkpoint(build_link_features(open_tables(spark, source), settings))
    scoring_start = settings.days_ago(scored_days)
    model_path = resolve_output_folder(spark, output_dir, "unlink_risk_model")
    train_unlink_risk_model(
        links.filter(col(LOGGED_AT) < scoring_start - UNLINK_HORIZON)
    ).write().overwrite().save(model_path)
    scored = score_links(links.filter(col(LOGGED_AT) >= scoring_start), model_path)
    return scored.select(
        LOG_ITEM_ID, LOG_PRODUCT_ID, col(LOGGED_AT).alias("linked_at"), "risk", "undone"
    )
