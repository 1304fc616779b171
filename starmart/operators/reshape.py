"""Grouping, pivot and unpivot operators."""

import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import slugify_name
from starmart.functions.columns import (
    Expression,
    as_column,
    literal,
    lowercase_names,
    as_name_list,
    named,
)
from starmart.operators.projection import columns_except

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "<=>": F.equal_null,
    "like": F.like,
    "ilike": F.ilike,
}


def group_by_first(df: DataFrame, n: int, *aggregates: Column) -> DataFrame:
    """Aggregate a table by its first ``n`` columns."""
    if not 0 < n <= len(df.columns):
        raise ValueError(f"Cannot group by the first {n} of {len(df.columns)} columns.")
    keys = [named(name) for name in df.columns[:n]]
    return (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )


def pivot(
    df: DataFrame,
    by: str | Iterable[str],
    column: Expression,
    values: Sequence[object],
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value: Expression = 1,
    else_value: Expression = 0,
    slugify_names: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Pivot to one row per group and one column per listed value, named prefix + value + suffix.

    Each output column applies the SQL aggregate ``agg`` to ``then_value`` where ``column`` matches
    the value under ``cmp``, and to ``else_value`` elsewhere. The defaults count matching rows.
    """
    if cmp.lower() not in COMPARISONS:
        raise ValueError(f"cmp must be one of {', '.join(COMPARISONS)}, not {cmp!r}.")
    names = [f"{prefix}{value}{suffix}" for value in values]
    names = [slugify_name(name) for name in names] if slugify_names else names
    if len(lowercase_names(names)) < len(names):
        raise ValueError(
            f"Several values would get the same column name: {', '.join(names)}."
        )

    keys = [named(key) for key in as_name_list(by)]
    if not names:
        return df.select(*keys).distinct()
    compare = COMPARISONS[cmp.lower()]
    case_exprs = [
        F.when(compare(as_column(column), literal(value)), as_column(then_value))
        .otherwise(as_column(else_value))
        .alias(f"_cell_{i}")
        for i, value in enumerate(values)
    ]
    modifier = "DISTINCT " if distinct else ""
    aggregates = [
        F.expr(f"{agg}({modifier}_cell_{i})").alias(name)
        for i, name in enumerate(names)
    ]
    return df.select(*keys, *case_exprs).groupBy(*keys).agg(*aggregates)


def unpivot(
    df: DataFrame,
    keep: Iterable[str] = (),
    remove: Iterable[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns into name-value rows in a single scan, preserving null values.

    ``keep`` lists the identifier columns to repeat on each row, and ``remove`` the columns to drop.
    Both lists are case-insensitive.
    """
    id_names = lowercase_names(keep)
    if missing_cols := id_names - lowercase_names(df.columns):
        raise ValueError(f"No such columns to keep: {', '.join(sorted(missing_cols))}.")
    id_cols = [named(name) for name in df.columns if name.lower() in id_names]
    fields = columns_except(df, id_names | lowercase_names(remove))
    if not fields:
        placeholder_cols = F.lit("").alias(field_name), F.lit(None).cast(cast_to).alias(
            value_name
        )
        return df.select(*id_cols, *placeholder_cols).where(F.lit(False))
    value_cols = [named(name).cast(cast_to).alias(name) for name in fields]
    return df.select(*id_cols, *value_cols).unpivot(
        id_cols, list(map(named, fields)), field_name, value_name
    )
