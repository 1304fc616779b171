"""Join operators for a star schema.

All joins are equi-joins: null keys never match, and duplicate keys fan out rows. No broadcast hints
are used, so Spark broadcasts a table only below its size threshold and otherwise shuffles both sides.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import width_bucket
from starmart.functions.columns import (
    Expression,
    as_column,
    as_name_list,
    named,
    quoted,
)
from starmart.operators.projection import columns_except, project
from starmart.operators.skew import HotKeys

JoinKeys = (
    str | tuple[Expression, Expression] | list[str | tuple[Expression, Expression]]
)
LookupColumns = str | Iterable[str] | Mapping[str, Expression]

_SALT_COLUMN = "_spread"
_NUM_KEY_RANGES = 32


class Step(NamedTuple):
    """The ``lookup`` arguments for one step of a ``lookup_chain``."""

    dimension: DataFrame
    on: JoinKeys
    take: LookupColumns


def join_header_lines(
    header: DataFrame,
    lines: DataFrame,
    on: str | list[str],
    hot_keys: HotKeys | bool = False,
) -> DataFrame:
    """Inner join lines to their headers, dropping unmatched rows on both sides.

    See ``lookup`` for ``hot_keys``.
    """
    joined_df = lookup(
        lines, header, on, columns_except(header, on), required=True, hot_keys=hot_keys
    )
    return project(joined_df, [*as_name_list(on), *columns_except(joined_df, on)])


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    take: LookupColumns,
    required: bool = False,
    hot_keys: HotKeys | bool = False,
) -> DataFrame:
    """Add columns from matching ``dimension`` rows, replacing columns of the same name.

    ``on`` is a shared column name, a pair of expressions over ``df`` and ``dimension``, or a list
    of those. ``take`` lists the columns to add, or maps new names to expressions over
    ``dimension``. Unmatched rows get nulls (left join), or are dropped if ``required`` (inner join).

    ``hot_keys`` salts keys that are too frequent on either side for one task. ``True`` eagerly
    samples both sides to detect them. By default, skew is left to adaptive query execution (AQE).
    """
    join_keys = {f"_key_{i}": pair for i, pair in enumerate(_resolve_join_keys(on))}
    lookup_cols = _resolve_lookup_columns(take)
    lookup_df = dimension.select(
        *(right.alias(name) for name, (_, right) in join_keys.items()),
        *(value.alias(f"_taken_{i}") for i, value in enumerate(lookup_cols.values())),
    )
    key_pairs = [(left, F.col(name)) for name, (left, _) in join_keys.items()]
    how = "inner" if required else "left"
    if hot_keys is True:
        hot_keys = HotKeys.between(
            df.select(*(left for left, _ in key_pairs)), lookup_df.select(*join_keys)
        )
    if hot_keys:
        joined_df = hot_keys.join(df, lookup_df, key_pairs, how)
    else:
        joined_df = df.join(
            lookup_df, [left == right for left, right in key_pairs], how
        )
    return joined_df.selectExpr(
        *map(quoted, columns_except(df, lookup_cols)),
        *(f"_taken_{i} AS {quoted(name)}" for i, name in enumerate(lookup_cols)),
    )


def lookup_chain(
    df: DataFrame, steps: Sequence[Step], hot_keys: bool = False
) -> DataFrame:
    """Look up snowflaked dimensions, joining each step to the previous step's dimension.

    The dimensions are joined to each other first, so the large ``df`` is joined only once.
    """
    first, *rest = steps
    dimension = (
        lookup_chain(first.dimension, rest, hot_keys) if rest else first.dimension
    )
    passthrough_cols = [
        name for step in rest for name in _resolve_lookup_columns(step.take)
    ]
    lookup_cols = _resolve_lookup_columns(first.take) | _resolve_lookup_columns(
        passthrough_cols
    )
    return lookup(df, dimension, first.on, lookup_cols, hot_keys=hot_keys)


def lookup_date_keys(
    df: DataFrame, dim_date: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Join the date dimension once per role to add date keys.

    ``roles`` maps new key columns to date or timestamp columns. Unmatched dates get a null key.
    """
    for key, date_col in roles.items():
        df = lookup(
            df, dim_date, (named(date_col).cast("date"), "full_date"), {key: "date_key"}
        )
    return df


def one_row_per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate ``df`` to one row per non-null key, for use in a join.

    Spark cannot split a hot key in a join that reuses an aggregation's partitioning. Adding the
    key's hash to the grouping leaves the groups unchanged but forces a new shuffle for the join.
    """
    hashed_df = df.where(named(key).isNotNull()).withColumn(
        _SALT_COLUMN, F.hash(named(key))
    )
    if not aggregates:
        return hashed_df.select(named(key), _SALT_COLUMN).distinct().drop(_SALT_COLUMN)
    return (
        hashed_df.groupBy(named(key), _SALT_COLUMN).agg(*aggregates).drop(_SALT_COLUMN)
    )


def near_keys(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers every numeric key in ``keys_df``, for data skipping.

    With sequential keys, it prunes most of a large table before a join with a few recent rows.
    It uses several ranges so that a single outlier does not widen it to the whole table.
    """
    key_col = named(key)
    min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
    buckets = keys_df.groupBy(width_bucket(key_col, min_key, max_key, _NUM_KEY_RANGES))
    ranges = buckets.agg(F.min(key_col), F.max(key_col)).collect()
    predicates = [
        key_col.between(lower, upper) for _, lower, upper in ranges if lower is not None
    ]
    return reduce(operator.or_, predicates, F.lit(False))


def rows_with_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the much smaller ``keys_df`` on a numeric key."""
    pruned_df = df.where(near_keys(keys_df, key))
    return project(
        pruned_df.join(one_row_per_key(keys_df, key), key, "left_semi"), df.columns
    )


def _resolve_join_keys(on: JoinKeys) -> list[tuple[Column, Column]]:
    keys = on if isinstance(on, list) else [on]
    key_pairs = [
        (named(key), named(key)) if isinstance(key, str) else key for key in keys
    ]
    return [(as_column(left), as_column(right)) for left, right in key_pairs]


def _resolve_lookup_columns(take: LookupColumns) -> dict[str, Column]:
    if isinstance(take, Mapping):
        return {name: as_column(value) for name, value in take.items()}
    return {name: named(name) for name in as_name_list(take)}
