"""Null-safe arithmetic functions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column

MONEY = "decimal(38,2)"

_BIGINT_LIMIT = float(2**63)


def safe_add(fields: Sequence[Expression]) -> Column:
    """Sum the fields, treating nulls as zero."""
    return reduce(operator.add, _fill_nulls_with_zero(fields))


def safe_subtract(fields: Sequence[Expression]) -> Column:
    """Subtract the remaining fields from the first, treating nulls as zero."""
    return reduce(operator.sub, _fill_nulls_with_zero(fields))


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Return the quotient, or null when the denominator is zero."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def width_bucket(
    value: Expression,
    min_value: Expression,
    max_value: Expression,
    num_buckets: Expression,
) -> Column:
    """Return the 1-based bucket number of a value in an equal-width histogram.

    Each bucket includes its lower bound. Values below the range get 0, and values at or above its
    upper bound get ``num_buckets + 1``.
    """
    return F.width_bucket(*map(as_column, (value, min_value, max_value, num_buckets)))


def whole_number(value: Expression) -> Column:
    """Cast a floating-point value to ``bigint``, returning null if the cast would be lossy.

    A plain cast would truncate 7002.5 to 7002, and comparing large ids as doubles loses precision.
    """
    number = as_column(value)
    is_exact = (
        (number == F.rint(number))
        & (number >= -_BIGINT_LIMIT)
        & (number < _BIGINT_LIMIT)
    )
    return F.when(is_exact, number.cast("bigint"))


def to_cents(value: Expression) -> Column:
    """Cast an amount to a two-place decimal for exact sums, rounding half away from zero."""
    return as_column(value).cast(MONEY)


def _fill_nulls_with_zero(fields: Sequence[Expression]) -> list[Column]:
    if isinstance(fields, str | Column) or not fields:
        raise ValueError("Expected a list with at least one field.")
    return [F.coalesce(as_column(field), F.lit(0)) for field in fields]
