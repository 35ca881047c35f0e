"""Pre-run data quality checks on the source tables. Findings are returned as rows and never fail the job."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)

from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.schemas import PRIMARY_KEYS, SCHEMAS
from tillwatch.sources.tables import Source, Tables, open_tables


class ForeignKey(NamedTuple):
    """A child table column that references the primary key of a parent table."""

    child_table: str
    child_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("product_sales", "store_id", "stores"),
    ForeignKey("product_sales", "customer_key", "customers"),
    ForeignKey("product_sales", "insights_product_key", "dim_product"),
    ForeignKey("fact_daily_product_sales", "insights_product_key", "dim_product"),
    ForeignKey("imported_products", "store_id", "stores"),
    ForeignKey("imported_products", "product_id", "products"),
    ForeignKey("imported_products", "predicted_category_id", "categories"),
    ForeignKey("link_events", "userid", "app_users"),
    ForeignKey("link_events", "importedproductid", "imported_products"),
    ForeignKey("link_events", "productid", "products"),
    ForeignKey("products", "brand_id", "brands"),
    ForeignKey("products", "brand_id", "dim_brand"),
)


def _stack_key_columns(tables: Tables, columns: list[tuple[str, str]]) -> DataFrame:
    """Unpivot `columns` into rows of list index (`number`) and value (`key`), scanning each table once."""
    structs_by_table: dict[str, list[Column]] = {}
    for index, (table, column) in enumerate(columns):
        structs_by_table.setdefault(table, []).append(
            struct(lit(index).alias("number"), col(column).alias("key"))
        )
    return reduce(
        DataFrame.union,
        (
            tables[name].select(inline(array(*structs)))
            for name, structs in structs_by_table.items()
        ),
    )


def _label_counts(
    counts_df: DataFrame, labels: Iterable[tuple[str, ...]], schema: str
) -> DataFrame:
    """Replace each `number` index with its label, filling in zero counts for empty tables."""
    indexed_labels = [(index, *label) for index, label in enumerate(labels)]
    labels_df = create_literal_df(
        counts_df.sparkSession, indexed_labels, f"number int, {schema}"
    )
    return labels_df.join(counts_df, "number", "left").drop("number").fillna(0)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and, for string columns, blank count."""

    def build_column_stats(name: str, dtype: str) -> Column:
        blank_count = (
            count_if(trim(name) == "") if dtype == "string" else lit(None).cast("long")
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            blank_count.alias("blank_count"),
        )

    return df.agg(
        array(*(build_column_stats(*column) for column in df.dtypes)).alias("all")
    ).select(inline("all"))


def _count_duplicate_keys(tables: Tables) -> DataFrame:
    """Count duplicates beyond the first occurrence in each primary key column. Only the keys are shuffled."""
    counts_df = (
        _stack_key_columns(tables, list(PRIMARY_KEYS.items()))
        .groupBy("number")
        .agg((count("key") - count_distinct("key")).alias("surplus_keys"))
    )
    return _label_counts(
        counts_df, PRIMARY_KEYS.items(), "table_name string, column_name string"
    )


def source_table_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every source table column for row count, missing values and duplicate keys.

    If a column is missing or has the wrong type, raises a `SchemaError` that names it.
    """
    tables = open_tables(spark, source)
    profiles = (
        profile_columns(tables[name]).withColumn("table_name", lit(name))
        for name in SCHEMAS
    )
    return reduce(DataFrame.union, profiles).join(
        _count_duplicate_keys(tables), ["table_name", "column_name"], "left"
    )


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the rows that reports drop because the key is null or has no parent row."""
    tables = open_tables(spark, source)
    child_keys_df = _stack_key_columns(
        tables, [(fk.child_table, fk.child_column) for fk in FOREIGN_KEYS]
    )
    parent_keys_df = _stack_key_columns(
        tables,
        [(fk.parent_table, PRIMARY_KEYS[fk.parent_table]) for fk in FOREIGN_KEYS],
    )
    # Match child and parent keys in one aggregation, so hot keys are combined map-side before the shuffle.
    key_stats_df = (
        child_keys_df.withColumn("is_parent", lit(False))
        .union(parent_keys_df.withColumn("is_parent", lit(True)))
        .groupBy("number", "key")
        .agg(
            count_if(~col("is_parent")).alias("uses"),
            F.max("is_parent").alias("has_parent"),
        )
    )
    is_orphan = col("key").isNotNull() & ~col("has_parent")
    counts_df = key_stats_df.groupBy("number").agg(
        F.sum("uses").alias("row_count"),
        F.sum(when(col("key").isNull(), col("uses"))).alias("null_rows"),
        F.sum(when(is_orphan, col("uses"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    return _label_counts(
        counts_df,
        FOREIGN_KEYS,
        "child_table string, child_column string, parent_table string",
    )
