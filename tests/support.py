"""Test helpers for building small source tables and comparing results."""

import csv
import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch import Tables
from tillwatch.definitions import get_sql_definition
from tillwatch.sources.schemas import SCHEMAS

parse_timestamp = datetime.fromisoformat
parse_date = date.fromisoformat

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def _coerce_value(value, data_type):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (
            parse_date(value) if pa.types.is_date(data_type) else parse_timestamp(value)
        )
    return value


def write_rows(path, table, rows):
    """Write dicts to one Parquet file of a source table. Missing columns are null; dates and timestamps may be strings."""
    schema = to_arrow_schema(SCHEMAS[table])
    assert all(set(row) <= set(schema.names) for row in rows)
    typed_rows = [
        {field.name: _coerce_value(row.get(field.name), field.type) for field in schema}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def append_rows(folder, table, rows):
    """Append a part file to a table created by `write_tables`."""
    table_dir = folder / f"{table}.parquet"
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*.parquet'))):03}.parquet",
        table,
        rows,
    )


def write_tables(folder, **rows_by_table):
    for table in SCHEMAS:
        append_rows(folder, table, rows_by_table.get(table, []))
    return folder


def override_tables(spark, folder, **transforms):
    """Load a folder's tables, applying the given transform to each named table or omitting it if None."""
    tables = Tables.in_folder(spark, folder)
    unchanged = {name: tables[name] for name in SCHEMAS if name not in transforms}
    return Tables.of(
        **unchanged,
        **{
            name: transform(tables[name])
            for name, transform in transforms.items()
            if transform
        },
    )


def run_sql(statement, folder):
    """Run a statement in DuckDB and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path if path.is_file() else path / '*.parquet'}'"
            )
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def _sort_key(row):
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, allowing a small tolerance for floats."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(df, name, folder):
    """Assert that a DataFrame has the same columns, types and rows as its SQL definition, and return the rows."""
    columns, rows = run_sql(get_sql_definition(name), folder)
    assert df.dtypes == columns
    assert_same_rows(df.collect(), rows)
    return rows


def values(df, *columns):
    """Collect the given columns as sorted tuples, or a single column as sorted values, with nulls last."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def csv_records(folder):
    """Read an export's records in file order, using a CSV reader independent of Spark."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder, for checking that none was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df):
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, conf):
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
