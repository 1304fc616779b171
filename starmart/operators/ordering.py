"""Order-dependent operators that avoid processing a whole table or group in one task.

A standard window sorts each window partition in a single task, which fails for a global window or
a heavily skewed group. These operators range-partition rows into evenly sized slices instead, and
bring together only one or two rows per slice.
"""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmart.functions.columns import (
    Expression,
    SortKey,
    as_column,
    as_name_list,
    named,
    sort_key,
    parse_sort_orders,
)
from starmart.scratch import pin
from starmart.sizes import input_megabytes

OrderBy = Column | str | Iterable[Column | str]

_SLICE = "_slice"
_ORIGIN = "_origin"
_POSITION = "_position"
_BOUND = "_bound"
_BEFORE = "_before"
_ENDS_SLICE = "_ends_slice"
_PART = "_part"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1
_SAMPLED_PER_SLICE = 40


def deduplicate(
    df: DataFrame, partition_by: str | Iterable[str], order_by: OrderBy
) -> DataFrame:
    """Keep the first row for each key, with all its columns. Null is treated as a regular key.

    Spark selects the first row per key within each input partition before the shuffle, so a hot key
    shuffles only one row per partition.
    """
    keys = map(as_column, as_name_list(partition_by))
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*parse_sort_orders(order_by))
    )
    return (
        df.withColumn(_POSITION, row_number)
        .where(F.col(_POSITION) == 1)
        .drop(_POSITION)
    )


def assign_keys(df: DataFrame, key: str, order_by: OrderBy | None = None) -> DataFrame:
    """Prepend a ``bigint`` surrogate key that numbers the rows from 1 without gaps.

    The default order is by all columns from left to right with nulls last, which makes the result
    independent of input order and partitioning. The sorted rows are materialized before they are
    counted, so recomputation after executor loss cannot move a row to another slice.
    """
    if order_by is None:
        order_by = [named(name).asc_nulls_last() for name in df.columns]
    sort_cols = parse_sort_orders(order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_df = _range_partition(
        df, sort_cols, _get_partition_count(df)
    ).sortWithinPartitions(*sort_cols)
    indexed_df = pin(sorted_df.withColumn(_POSITION, row_index), "sorted")

    row_counts = dict(indexed_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    slice_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_SLICE)
    ]
    return indexed_df.select(
        (slice_offset + F.col(_POSITION)).alias(key), *map(named, df.columns)
    )


def with_previous(
    df: DataFrame,
    columns: str | Iterable[str],
    order_by: OrderBy,
    partition_by: str | Iterable[str] = (),
    name: str = "previous",
    where: Expression = True,
) -> DataFrame:
    """Add a struct with the previous row's ``columns``, null for the first row of each group.

    This is ``lag`` for groups of any size; reverse the order to get ``lead``. ``where`` filters
    the result and may reference the new struct. Passing it here is cheaper than filtering
    afterwards: all rows are shuffled once, but only matching rows and two boundary rows per slice
    are shuffled again.
    """
    keys = [named(key) for key in as_name_list(partition_by)]
    sort_cols = [*keys, *parse_sort_orders(order_by)]
    group_key = F.struct(F.lit(0), *keys)
    current_row = F.struct(
        group_key.alias("key"),
        F.struct(*map(named, as_name_list(columns))).alias("row"),
    )
    lagged_row = F.col(_BEFORE)
    previous = F.when(lagged_row["key"].eqNullSafe(group_key), lagged_row["row"])

    num_slices = _get_partition_count(df)
    slice_window = Window.partitionBy(_SLICE).orderBy(*sort_cols)
    window_cols = {
        _BEFORE: F.lag(current_row).over(slice_window),
        _ENDS_SLICE: F.lead(_SLICE).over(slice_window).isNull(),
    }
    sliced_df = _with_range_ids(df, sort_cols, num_slices)
    lagged_df = sliced_df.repartitionById(num_slices, _SLICE).withColumns(window_cols)

    # Only the first row of each slice still lacks its predecessor. Send each slice's first and last
    # rows to one small extra partition, while interior rows stay partitioned by slice.
    is_slice_start = lagged_row.isNull()
    is_boundary = is_slice_start | F.col(_ENDS_SLICE)
    boundary_window = Window.partitionBy(_PART).orderBy(_SLICE, ~is_slice_start)
    return (
        lagged_df.withColumn(name, previous)
        .where(is_boundary | as_column(where))
        .withColumn(_PART, F.when(is_boundary, num_slices).otherwise(F.col(_SLICE)))
        .repartitionById(num_slices + 1, _PART)
        .withColumn(
            _BEFORE, F.coalesce(lagged_row, F.lag(current_row).over(boundary_window))
        )
        .select(*map(named, df.columns), previous.alias(name))
        .where(as_column(where))
    )


def _range_partition(
    df: DataFrame, sort_cols: list[Column], num_slices: int
) -> DataFrame:
    """Range-partition rows by ``sort_cols`` and add the partition ID as a column.

    Ties are broken by source partition ID. This spreads large runs of equal rows across slices
    and, unlike a random salt, is deterministic across task retries.
    """
    salted_df = df.withColumn(_ORIGIN, F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(num_slices, *sort_cols, _ORIGIN).drop(
        _ORIGIN
    )
    return partitioned_df.withColumn(_SLICE, F.spark_partition_id())


def _with_range_ids(
    df: DataFrame, sort_cols: list[Column], num_slices: int
) -> DataFrame:
    """Add each row's range partition ID for ``sort_cols``, without shuffling the rows.

    Range bounds are computed once from a sample, and rows are assigned by binary search. Any bounds
    preserve the sort order, so they only affect how balanced the slices are. Ties are broken by
    source partition ID, as in ``_range_partition``.
    """
    keys = [
        *map(sort_key, sort_cols),
        SortKey(F.col(_ORIGIN), descending=False, nulls_first=True),
    ]
    sliced_df = df.withColumns({_ORIGIN: F.spark_partition_id(), _SLICE: F.lit(0)})
    key_struct = F.struct(*(key.value.alias(f"key_{i}") for i, key in enumerate(keys)))
    sample_size = _SAMPLED_PER_SLICE * num_slices
    sample_df = sliced_df.sample(
        min(1.0, sample_size / max(df.count(), 1)), seed=0
    ).orderBy(*sort_cols, _ORIGIN)
    samples = [
        row[0] for row in sample_df.select(F.to_json(key_struct)).take(2 * sample_size)
    ]
    json_bounds = (
        [samples[i * len(samples) // num_slices] for i in range(1, num_slices)]
        if samples
        else []
    )
    bounds_type = ArrayType(sliced_df.select(key_struct).schema[0].dataType)
    bounds = F.from_json(F.lit(f"[{', '.join(json_bounds)}]"), bounds_type)

    bound = F.col(_BOUND)
    slice_id = F.col(_SLICE)
    is_after = F.lit(False)
    for i, key in reversed(list(enumerate(keys))):
        bound_key = bound[f"key_{i}"]
        is_after = F.when(key.value.eqNullSafe(bound_key), is_after).otherwise(
            key.sorts_after(bound_key)
        )
    should_advance = (bound.isNotNull() & is_after).cast("int")
    for step in (2**power for power in reversed(range(len(json_bounds).bit_length()))):
        sliced_df = sliced_df.withColumn(_BOUND, F.get(bounds, slice_id + (step - 1)))
        sliced_df = sliced_df.withColumn(_SLICE, slice_id + should_advance * step)
    return sliced_df.drop(_ORIGIN, _BOUND)


def _get_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, scaled down to one per core for small inputs.

    Without an explicit count, Spark would coalesce slices of equal rows because they compress well.
    """
    spark = df.sparkSession
    target_count = max(input_megabytes(df), spark.sparkContext.defaultParallelism)
    return min(target_count, int(spark.conf.get("spark.sql.shuffle.partitions")))
