"""Helpers for column references, predicates and aliased aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's built-in functions do, and return a Column."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    condition = col(names[0]).isNotNull()
    for name in names[1:]:
        condition &= col(name).isNotNull()
    return condition


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def sums(*names: str) -> list[Column]:
    """Build sum aggregates aliased to their input columns, so the same list can also merge partial results."""
    return [F.sum(name).alias(name) for name in names]


def min_aggs(*names: str) -> list[Column]:
    """Build min aggregates aliased to their input columns."""
    return [F.min(name).alias(name) for name in names]


def max_aggs(*names: str) -> list[Column]:
    """Build max aggregates aliased to their input columns. On a boolean column, max is equivalent to `any`."""
    return [F.max(name).alias(name) for name in names]
