"""Skew-tolerant helpers for random sampling, joins and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import lowercase_names


def uniform(*keys: Column) -> Column:
    """Return a deterministic pseudo-random number in (0, 1), derived only from ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    while name.lower() in lowercase_names(df.columns):
        name += "_"
    return name


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), salting the join key to mitigate skew.

    The salt is derived from the ``salt_by`` column. Each lookup row is replicated only for the
    salts that occur with its key, so a rare key needs one copy and a hot key one per task.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(df))
    )
    replicated_df = (
        salted_df.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, salt_col], how).drop(salt_col)


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of ``values``.

    ``bucket`` must split the sort order into ascending ranges small enough for a single task.
    Only per-bucket totals are combined across a group. The bucket and group keys must be non-null.
    """
    bucket_col = unique_column_name(df, "section")
    offset_cols = {name: unique_column_name(df, f"before_{name}") for name in values}
    bucketed_df = df.withColumn(bucket_col, bucket)
    totals_df = bucketed_df.groupBy(*group_cols, bucket_col).agg(
        *(F.sum(value).alias(offset_cols[name]) for name, value in values.items())
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = totals_df.withColumns(
        {
            name: F.coalesce(F.sum(name).over(offset_window), F.lit(0))
            for name in offset_cols.values()
        }
    )
    running_window = (
        Window.partitionBy(*group_cols, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(offset_cols[name]) + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    # Repartition by bucket, or the join could inherit the offsets' group-level partitioning.
    joined_df = bucketed_df.join(offsets_df, [*group_cols, bucket_col]).repartition(
        *group_cols, bucket_col
    )
    return joined_df.withColumns(sums).drop(bucket_col, *offset_cols.values())
