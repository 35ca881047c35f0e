"""Full-table exports in the reports' CSV format, read back to show that the round trip is lossless."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.csv_files import read_csv, write_csv
from tillwatch.sources.files import Location
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import resolve_output_folder


def export_table(
    spark: SparkSession,
    source: Source,
    table_name: str,
    output_dir: Location | None = None,
) -> DataFrame:
    """Overwrite a table's CSV export and return the rows read back from it. Empty strings are read back as null."""
    folder = resolve_output_folder(spark, output_dir, f"{table_name}_csv")
    write_csv(open_tables(spark, source)[table_name], folder)
    return read_csv(spark, folder, SCHEMAS[table_name])


def menu_csv_roundtrip(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Export all menu items as CSV and read them back, preserving quotes, spaces and line breaks."""
    return export_table(spark, source, "imported_products", output_dir)


def daily_sales_csv_roundtrip(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Export the daily sales fact table as CSV and read it back, preserving exact amounts and dates."""
    return export_table(spark, source, "fact_daily_product_sales", output_dir)
