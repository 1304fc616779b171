"""Row-level data quality checks. A rule that evaluates to null is not a violation.

Each check returns the failing rows with all their columns. Its predicate is also exposed
separately, so that a suite can count failures for many checks in a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column


def not_null(df: DataFrame, column: Expression) -> DataFrame:
    """Return rows where the column is null."""
    return df.where(is_null(column))


def accepted_range(
    df: DataFrame,
    column: Expression,
    min_value: Expression = None,
    max_value: Expression = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows whose value is out of range. Each bound is optional and may be a column."""
    return df.where(is_out_of_range(column, min_value, max_value, inclusive))


def expression_is_true(
    df: DataFrame, expression: Expression, column: str = ""
) -> DataFrame:
    """Return rows where ``expression`` is false. With ``column``, it may be partial: ``">= 0"``."""
    return df.where(is_false(expression, column))


def not_empty_string(
    df: DataFrame, column: str, trim_whitespace: bool = True
) -> DataFrame:
    """Return rows whose string is empty or (by default) only spaces, with the column trimmed."""
    return df.where(is_empty(column, trim_whitespace)).withColumn(
        column, F.trim(column)
    )


def is_null(column: Expression) -> Column:
    """Return the failure predicate for ``not_null``."""
    return as_column(column).isNull()


def is_out_of_range(
    column: Expression,
    min_value: Expression = None,
    max_value: Expression = None,
    inclusive: bool = True,
) -> Column:
    """Return the failure predicate for ``accepted_range``."""
    value = as_column(column)
    low = as_column(min_value)
    high = as_column(max_value)
    return (
        (value < low) | (value > high)
        if inclusive
        else (value <= low) | (value >= high)
    )


def is_false(expression: Expression, column: str = "") -> Column:
    """Return the failure predicate for ``expression_is_true``."""
    return ~as_column(f"{column} {expression}" if column else expression)


def is_empty(column: Expression, trim_whitespace: bool = True) -> Column:
    """Return the failure predicate for ``not_empty_string``."""
    text = as_column(column)
    return (F.trim(text) if trim_whitespace else text) == ""
