"""Approximate price distributions using per-task quantile sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from tillwatch.functions.amounts import to_money
from tillwatch.functions.columns import all_not_null
from tillwatch.functions.dates import week_of
from tillwatch.operators.joins import salted_join
from tillwatch.plans.brand_sales import MARKET_KEYS, PRODUCT_KEY
from tillwatch.plans.receipt_lines import SOLD_AT, is_included_in_insights, net_amount
from tillwatch.sources.tables import Source, open_tables

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / _ACCURACY.
_ACCURACY = 1000


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of net line prices per week, state and category, to detect data entry errors.

    Each estimate is an observed price, to 15 digits of precision. The minimum and maximum are exact.
    """
    tables = open_tables(spark, source)
    lines = tables["product_sales"].filter(
        is_included_in_insights()
        & all_not_null("state", SOLD_AT, "base_price", "discount")
    )
    estimates = percentile_approx(net_amount(), list(QUANTILES.values()), _ACCURACY)
    return (
        salted_join(
            lines, tables["dim_product"].filter(all_not_null("category")), PRODUCT_KEY
        )
        .groupBy(week_of(SOLD_AT).alias("week_start"), *MARKET_KEYS)
        .agg(
            count("*").alias("line_count"),
            to_money(F.min(net_amount())).alias("min_price"),
            *(
                to_money(estimates[index]).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            to_money(F.max(net_amount())).alias("max_price"),
        )
    )
