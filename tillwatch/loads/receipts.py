"""Full loads of the tables built from receipt lines. Each run overwrites the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillwatch.functions.amounts import to_money
from tillwatch.functions.columns import all_not_null, max_aggs, min_aggs, sums
from tillwatch.functions.dates import day_of
from tillwatch.operators.joins import flag_matching_keys
from tillwatch.plans.brand_sales import PRODUCT_KEY
from tillwatch.plans.receipt_lines import (
    SOLD_AT,
    is_delivery,
    net_amount,
    with_demographics,
)
from tillwatch.sources.files import Location
from tillwatch.sources.parquet_tables import store_table
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import resolve_output_folder

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def validate_lines(
    lines_df: DataFrame, stores: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add an `outcome` column with each line's first validation failure, or 'accepted' if all checks pass."""
    outcome = (
        when(col(SOLD_AT).isNull(), "no_time")
        .when(col("state").isNull(), "no_state")
        .when(~col("known_store"), "no_store")
        .when(~col("known_product"), "no_product")
        .when(~all_not_null("base_price", "discount"), "no_amount")
        .otherwise(ACCEPTED)
    )
    flagged_df = flag_matching_keys(
        flag_matching_keys(lines_df, stores, "store_id", "known_store"),
        dim_product,
        PRODUCT_KEY,
        "known_product",
    )
    return flagged_df.select(*lines_df.columns, outcome.alias("outcome"))


def receipt_line_load(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Load receipt lines by sale date, quarantine invalid ones with a reason, and return totals of the written rows.

    `receipt_lines/shelf=accepted` holds the valid lines, partitioned by `sale_date`, and
    `receipt_lines/shelf=quarantine` holds the rest in a single partition. One job writes both, so every line
    ends up in exactly one of them.
    """
    tables = open_tables(spark, source)
    is_accepted = col("outcome") == ACCEPTED
    validated_df = validate_lines(
        tables["product_sales"], tables["stores"], tables["dim_product"]
    ).withColumns(
        {
            "shelf": when(is_accepted, ACCEPTED).otherwise(QUARANTINE),
            "sale_date": when(is_accepted, day_of(SOLD_AT)),
        }
    )
    return (
        store_table(
            validated_df,
            resolve_output_folder(spark, output_dir, "receipt_lines"),
            ["shelf", "sale_date"],
        )
        .groupBy(day_of(SOLD_AT).alias("sale_date"), "outcome")
        .agg(
            count("*").alias("line_count"),
            to_money(F.sum(net_amount())).alias("net_sales"),
        )
    )


def receipt_totals(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Write one row per transaction, with its net sales and its delivery and demographics flags."""
    tables = open_tables(spark, source)
    receipt_keys = ["store_id", "receipt_id"]
    lines_df = tables["product_sales"].filter(all_not_null(*receipt_keys))
    amount_cols = {
        "line_count": lit(1),
        "net_sales": net_amount(),
        "total_discount": when(all_not_null("base_price"), col("discount")),
    }
    measures = [
        *min_aggs("sold_at"),
        *sums(*amount_cols),
        *max_aggs("has_delivery", "has_demographics"),
    ]
    transactions_df = (
        with_demographics(lines_df, tables["customers"], [*receipt_keys, PRODUCT_KEY])
        .withColumns(
            {"sold_at": col(SOLD_AT), "has_delivery": is_delivery(), **amount_cols}
        )
        .groupBy(*receipt_keys, PRODUCT_KEY)
        .agg(*measures)
        .groupBy(*receipt_keys)
        .agg(*measures[:2], count(PRODUCT_KEY).alias("product_count"), *measures[2:])
        .withColumns({name: to_money(name) for name in ("net_sales", "total_discount")})
    )
    return store_table(
        transactions_df, resolve_output_folder(spark, output_dir, "transactions")
    )
