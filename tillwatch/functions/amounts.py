"""Money and ratio helpers. Amounts are summed as exact decimals and cast to double only for division."""

from fractions import Fraction

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    signum,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

from tillwatch.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,4)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for all monetary outputs."""
    return as_column(amount).cast(MONEY_TYPE)


def to_money_or_zero(amount: ColumnOrName) -> Column:
    """Apply `to_money`, replacing null (such as an empty sum) with 0."""
    return to_money(coalesce(amount, lit(0)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null on division by zero so that a single group cannot fail the job."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share_of_total(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return each row's share of its window partition's total.

    Each partition is processed by a single task, so use this only on aggregated rows with bounded group sizes,
    such as brands per market. For groups of stores or items, aggregate the totals and join them back.
    """
    return safe_divide(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def multiply_exact(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two amounts or counts exactly, each scaled by 10,000 to an integer. Return null beyond 38 digits."""
    scaled = (
        try_multiply(to_money(value), lit(10_000)).cast("decimal(38,0)")
        for value in (left, right)
    )
    return try_multiply(*scaled)


def compare_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    threshold: float,
    approx_ratio: Column,
) -> Column:
    """Compare a ratio of `multiply_exact` results with a threshold.

    Return -1, 0 or 1 if the ratio is below, at or above the threshold, or null for a zero denominator.

    Exact arithmetic avoids floating-point error: with doubles, 0.35 - 0.3 is less than 0.05. The comparison falls
    back to `approx_ratio` only when the products overflow, which starts at amounts near 10 ** 14.
    """
    threshold_num, threshold_den = (
        Fraction(threshold).limit_denominator(10**9).as_integer_ratio()
    )
    diff = try_subtract(
        try_multiply(numerator, lit(threshold_den)),
        try_multiply(denominator, lit(threshold_num)),
    )
    exact_sign = when(as_column(denominator) != 0, signum(diff) * signum(denominator))
    return coalesce(exact_sign, signum(approx_ratio - threshold))
