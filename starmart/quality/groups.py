"""Aggregate data quality checks on a single table.

Each check is one aggregation with a fixed-size buffer, so skewed groups are partially aggregated
before the shuffle. ``by`` lists the grouping columns, and null keys form their own group. If it is
omitted, the whole table is one group.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.functions import add_periods, safe_divide
from starmart.functions.columns import (
    Expression,
    as_column,
    literal,
    as_name_list,
    named,
)

GroupKeys = str | Iterable[str]


def unique(df: DataFrame, column: Expression) -> DataFrame:
    """Return duplicate non-null values with their count as ``n_records``."""
    value = as_column(column)
    counts_df = (
        df.where(value.isNotNull()).groupBy(value).agg(F.count("*").alias("n_records"))
    )
    return counts_df.where(F.col("n_records") > 1)


def unique_combination(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return duplicate combinations of ``columns``, treating nulls as equal."""
    counts_df = _group_by_keys(df, columns).agg(F.count("*").alias("_rows"))
    return counts_df.where(F.col("_rows") > 1).drop("_rows")


def accepted_values(
    df: DataFrame, column: Expression, values: Sequence[object]
) -> DataFrame:
    """Return non-null values that are not in ``values``, as ``value_field`` with ``n_records``."""
    value = as_column(column)
    invalid_df = df.where(value.isNotNull() & ~value.isin(*map(literal, values)))
    return invalid_df.groupBy(value.alias("value_field")).agg(
        F.count("*").alias("n_records")
    )


def not_accepted_values(
    df: DataFrame, column: Expression, values: Sequence[object]
) -> DataFrame:
    """Return the disallowed ``values`` found in the column, as ``value_field``."""
    value = as_column(column)
    return (
        df.where(value.isin(*map(literal, values)))
        .select(value.alias("value_field"))
        .distinct()
    )


def at_least_one(df: DataFrame, column: Expression, by: GroupKeys = ()) -> DataFrame:
    """Return groups with no non-null values. ``filler_column`` is the non-null count (0)."""
    counts_df = _group_by_keys(df, by).agg(
        F.count(as_column(column)).alias("filler_column")
    )
    return counts_df.where(F.col("filler_column") == 0)


def not_constant(df: DataFrame, column: Expression, by: GroupKeys = ()) -> DataFrame:
    """Return groups with exactly one distinct non-null value. ``filler_column`` is that count (1)."""
    value = as_column(column)
    # Comparing min and max avoids the shuffle of distinct values that a distinct count requires.
    is_constant = (F.min(value) == F.max(value)).cast("bigint").alias("filler_column")
    return _group_by_keys(df, by).agg(is_constant).where(F.col("filler_column") == 1)


def not_null_proportion(
    df: DataFrame,
    column: Expression,
    at_least: float,
    at_most: float = 1.0,
    by: GroupKeys = (),
) -> DataFrame:
    """Return groups whose proportion of non-null values is outside the inclusive bounds."""
    proportion = safe_divide(F.count(as_column(column)), F.count("*")).alias(
        "not_null_proportion"
    )
    proportions_df = _group_by_keys(df, by).agg(proportion)
    return proportions_df.where(
        ~F.col("not_null_proportion").between(at_least, at_most)
    )


def recency(
    df: DataFrame,
    column: Expression,
    datepart: str,
    interval: int,
    ignore_time_component: bool = False,
    by: GroupKeys = (),
    now: Expression = "localtimestamp()",
) -> DataFrame:
    """Return stale groups, whose ``most_recent`` value is older than ``threshold``.

    The threshold is ``interval`` units of ``datepart`` before ``now``. Pass ``now`` for reproducible
    results. With ``ignore_time_component``, values are compared as dates.
    """
    data_type = "date" if ignore_time_component else "timestamp_ntz"
    latest_df = _group_by_keys(df, by).agg(
        F.max(as_column(column)).cast(data_type).alias("most_recent"),
        add_periods(now, datepart, -interval).cast(data_type).alias("threshold"),
    )
    return latest_df.where(F.col("most_recent") < F.col("threshold"))


def _group_by_keys(df: DataFrame, by: GroupKeys) -> GroupedData:
    return df.groupBy(*map(named, as_name_list(by)))
