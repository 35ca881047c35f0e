"""CSV format shared by all exports: UTF-8, a header row, quotes escaped by doubling, nulls as empty fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so cap the size of each file.
_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite the CSV export in `folder`. Sort order is preserved when the files are read in filename order."""
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV export. Without a schema, all columns are read as strings.

    Reading fails if the header does not match the schema or a value cannot be parsed as its column's type.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(folder, schema=schema)
