"""Storage-independent access to the source tables. Each table's schema is validated on first use."""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.dates import date_literal
from tillwatch.sources.files import Location, join_path, is_file
from tillwatch.sources.schemas import SCHEMAS, validate_schema

StreamOpener = Callable[[str, Mapping[str, str]], DataFrame]

# Spark does not push TIMESTAMP_NTZ filters down to Parquet row groups. Large tables should therefore be
# partitioned by a date column derived from the timestamp, using the name given here.
DAY_COLUMNS = {"transaction_date_local": "sale_date", "eventdatepst": "event_date"}


class Tables:
    """Lazy lookup of source tables by name, e.g. `tables["stores"]`. Unused tables need not exist."""

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_stream: StreamOpener | None = None,
    ):
        self._open_table = open_table
        self._open_stream = open_stream
        self._checked: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: Location) -> "Tables":
        """Read tables stored in `folder` as `NAME.parquet`, each a single file or a folder of files."""

        def open_stream(name: str, options: Mapping[str, str]) -> DataFrame:
            path = join_path(folder, f"{name}.parquet")
            # Spark's file stream source accepts a folder or a glob pattern, but not a single file path.
            stream_path = (
                join_path(folder, f"{{{name}.parquet}}")
                if is_file(spark, path)
                else path
            )
            return (
                spark.readStream.schema(SCHEMAS[name])
                .options(**options)
                .parquet(stream_path)
            )

        return cls(
            lambda name: spark.read.parquet(join_path(folder, f"{name}.parquet")),
            open_stream,
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """Read tables or views from a database in the session catalog."""

        def open_table(name: str) -> DataFrame:
            # Invalidate the file listing that the session cached on first use.
            spark.catalog.refreshTable(f"{database}.{name}")
            return spark.table(f"{database}.{name}")

        return cls(
            open_table,
            lambda name, options: spark.readStream.options(**options).table(
                f"{database}.{name}"
            ),
        )

    @classmethod
    def of(cls, **dataframes: DataFrame) -> "Tables":
        """Wrap existing DataFrames, such as those loaded through a warehouse connector."""
        return cls(dataframes.__getitem__)

    def reopened(self) -> "Tables":
        """Return a new instance that sees the current files. Each instance caches file listings on first use."""
        return Tables(self._open_table, self._open_stream)

    def __getitem__(self, name: str) -> DataFrame:
        return self._as_stored(name).to(SCHEMAS[name])

    def dated(
        self,
        name: str,
        timestamp_col: str,
        start_date: date | None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Return the rows whose `timestamp_col` falls between `start_date` and `end_date`, inclusive.

        If the table is partitioned by the corresponding date column in `DAY_COLUMNS`, partitions outside
        the range are pruned.
        """
        df = self._as_stored(name)
        for column in df.columns:
            if column.lower() in (timestamp_col, DAY_COLUMNS[timestamp_col]):
                if start_date is not None:
                    df = df.filter(col(column) >= date_literal(start_date))
                if end_date is not None:
                    df = df.filter(
                        col(column) < date_literal(end_date + timedelta(days=1))
                    )
        return df.to(SCHEMAS[name])

    def lines_dated(self, start_date: date, end_date: date | None = None) -> DataFrame:
        """Return the receipt lines sold between `start_date` and `end_date`, inclusive."""
        return self.dated(
            "product_sales", "transaction_date_local", start_date, end_date
        )

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read a table as a stream of its existing rows followed by newly appended rows."""
        if self._open_stream is None:
            raise ValueError(
                "only tables in a folder or a catalog can be read as streams"
            )
        self._as_stored(name)
        return self._open_stream(name, options).select(SCHEMAS[name].names)

    def _as_stored(self, name: str) -> DataFrame:
        if name not in self._checked:
            table = self._open_table(name)
            validate_schema(name, table.schema)
            self._checked[name] = table
        return self._checked[name]


Source = Location | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's `source` to a `Tables` instance. A path is treated as a folder of Parquet tables."""
    return source if isinstance(source, Tables) else Tables.in_folder(spark, source)
