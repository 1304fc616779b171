"""Data quality checks that compare two tables.

The tables are unioned and each side's rows are counted per group. This needs one scan per table
and one pre-aggregated shuffle, whereas set differences or a full outer join would need several.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column, as_name_list, named
from starmart.operators import one_row_per_key
from starmart.quality.groups import GroupKeys

_IN_A = "_in_a"
_ROWS_A = "_rows_a"
_ROWS_B = "_rows_b"


def relationships(
    df: DataFrame, column: Expression, to: DataFrame, field: Expression
) -> DataFrame:
    """Return the full rows whose non-null foreign key has no matching ``field`` in ``to``."""
    foreign_key = as_column(column)
    parent_keys_df = one_row_per_key(
        to.select(as_column(field).alias("_parent")), "_parent"
    )
    return df.where(foreign_key.isNotNull()).join(
        parent_keys_df, foreign_key == F.col("_parent"), "left_anti"
    )


def relationships_where(
    df: DataFrame,
    column: Expression,
    to: DataFrame,
    field: Expression,
    from_condition: Expression = True,
    to_condition: Expression = True,
) -> DataFrame:
    """Run ``relationships`` on filtered inputs, returning orphan ``id`` and a null ``right_id``."""
    child_df = df.where(as_column(from_condition)).select(as_column(column).alias("id"))
    parent_df = to.where(as_column(to_condition)).select(
        as_column(field).alias("right_id")
    )
    null_id = F.lit(None).cast(parent_df.schema["right_id"].dataType)
    return relationships(child_df, "id", parent_df, "right_id").withColumn(
        "right_id", null_id
    )


def cardinality_equality(
    df: DataFrame, column: str, to: DataFrame, field: Expression
) -> DataFrame:
    """Return the (value, ``num_rows``) pairs that appear in only one of the two tables."""
    counts_df = _count_rows_per_side(
        df.select(named(column)), to.select(as_column(field).alias(column))
    )
    mismatched_df = counts_df.where(F.col(_ROWS_A) != F.col(_ROWS_B))
    num_rows = F.explode(F.array(_ROWS_A, _ROWS_B)).alias("num_rows")
    return mismatched_df.select(named(column), num_rows).where(F.col("num_rows") > 0)


def equality(
    df: DataFrame, compare: DataFrame, columns: Iterable[str] = ()
) -> DataFrame:
    """Return the symmetric difference, with ``which_diff`` set to 'a_minus_b' or 'b_minus_a'.

    ``columns`` defaults to all columns of ``df``. The comparison is null-safe and ignores duplicates.
    """
    compare_columns = [named(name) for name in as_name_list(columns) or df.columns]
    counts_df = _count_rows_per_side(
        df.select(*compare_columns), compare.select(*compare_columns)
    )
    which_diff = F.when(F.col(_ROWS_B) == 0, "a_minus_b").when(
        F.col(_ROWS_A) == 0, "b_minus_a"
    )
    return counts_df.where(which_diff.isNotNull()).select(
        which_diff.alias("which_diff"), *compare_columns
    )


def equal_rowcount(
    df: DataFrame, compare: DataFrame, by: GroupKeys = (), strict: bool = False
) -> DataFrame:
    """Return each group with both sides' keys, ``count_a``, ``count_b`` and ``diff_count``.

    By default, null keys never match and a group present on only one side has a null difference.
    With ``strict``, null keys match and a missing side counts as zero rows.
    """
    counts_df = _compare_group_counts(df, compare, by, strict, "count_a", "count_b")
    return counts_df.withColumn(
        "diff_count", F.abs(F.col("count_a") - F.col("count_b"))
    )


def fewer_rows_than(
    df: DataFrame, compare: DataFrame, by: GroupKeys = (), strict: bool = False
) -> DataFrame:
    """Return each group, matched as in ``equal_rowcount``, with its ``row_count_delta``.

    The delta is the number of extra rows in ``df``, 1 if the counts are equal, or 0 if ``df`` has
    fewer rows than ``compare``.
    """
    counts_df = _compare_group_counts(
        df, compare, by, strict, "count_our_model", "count_comparison_model"
    )
    excess = F.col("count_our_model") - F.col("count_comparison_model")
    delta = F.when(excess >= 0, F.greatest(excess, F.lit(1))).otherwise(0)
    return counts_df.withColumn("row_count_delta", delta)


def _count_rows_per_side(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in two DataFrames with the same columns."""
    union_df = df_a.withColumn(_IN_A, F.lit(True)).unionByName(
        df_b.withColumn(_IN_A, F.lit(False))
    )
    return union_df.groupBy(*map(named, df_a.columns)).agg(
        F.count_if(_IN_A).alias(_ROWS_A), F.count_if(~F.col(_IN_A)).alias(_ROWS_B)
    )


def _compare_group_counts(
    df_a: DataFrame,
    df_b: DataFrame,
    by: GroupKeys,
    strict: bool,
    alias_a: str,
    alias_b: str,
) -> DataFrame:
    keys = {name: named(name) for name in as_name_list(by)}
    has_null_key = reduce(
        operator.or_, (key.isNull() for key in keys.values()), F.lit(False)
    )
    # groupBy treats null keys as equal. Flagging them on one side prevents them from matching.
    null_key_flag = F.lit(False) if strict else has_null_key
    counts_df = _count_rows_per_side(
        df_a.select(*keys.values(), null_key_flag.alias("_kept_apart")),
        df_b.select(*keys.values(), F.lit(False).alias("_kept_apart")),
    )
    side_counts = {"a": F.col(_ROWS_A), "b": F.col(_ROWS_B)}
    side_keys = [
        F.when(count > 0, key).alias(f"{name}_{side}")
        for name, key in keys.items()
        for side, count in side_counts.items()
    ]
    count_a, count_b = (
        count if strict else F.nullif(count, F.lit(0)) for count in side_counts.values()
    )
    return counts_df.select(*side_keys, count_a.alias(alias_a), count_b.alias(alias_b))
