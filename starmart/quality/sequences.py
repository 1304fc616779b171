"""Data quality checks that compare adjacent rows, in groups of any size or across a whole table."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import add_periods, slugify_name
from starmart.functions.columns import Expression, as_column, as_name_list, named
from starmart.operators import with_previous
from starmart.quality.groups import GroupKeys

# Required comparison between a range's upper bound and the next lower bound, per gap rule.
_GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    df: DataFrame,
    column: str,
    interval: float = 1,
    datepart: str | None = None,
    by: GroupKeys = (),
) -> DataFrame:
    """Return values that are not exactly one step after the previous value, ``previous_<column>``.

    The step size is ``interval``, in ``datepart`` units if given. Nulls are ignored, the first
    value in each group passes, and duplicates fail.
    """
    keys = [named(name) for name in as_name_list(by)]
    value = named(column)
    previous_value = F.col("_previous")[column]
    if datepart:
        is_sequential = value.cast("timestamp_ntz") == add_periods(
            previous_value, datepart, interval
        )
    else:
        is_sequential = value.eqNullSafe(F.try_add(previous_value, F.lit(interval)))
    violations_df = with_previous(
        df.where(value.isNotNull()).select(*keys, value),
        column,
        order_by=value,
        partition_by=by,
        name="_previous",
        where=previous_value.isNotNull() & ~is_sequential,
    )
    return violations_df.select(
        *keys, value, previous_value.alias(slugify_name(f"previous_{column}"))
    )


def mutually_exclusive_ranges(
    df: DataFrame,
    lower: Expression,
    upper: Expression,
    by: GroupKeys = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Return ranges with invalid bounds (``range_ok``) or an overlap or gap violation (``next_ok``).

    Ranges in each group are ordered by ascending bounds, nulls last. ``gaps`` is ``"allowed"``,
    ``"not_allowed"`` or ``"required"``. Any comparison with a null bound fails.
    """
    if gaps not in _GAP_RULES:
        raise ValueError(f"gaps must be one of {', '.join(_GAP_RULES)}, not {gaps!r}.")
    keys = [named(name) for name in as_name_list(by)]
    low = F.col("lower_bound")
    high = F.col("upper_bound")
    next_low = F.col("_next.lower_bound")
    is_last = F.col("_next").isNull()
    range_ok = (low <= high if zero_length_range_allowed else low < high).eqNullSafe(
        True
    )
    next_ok = is_last | _GAP_RULES[gaps](high, next_low).eqNullSafe(True)

    bounds = as_column(lower).alias("lower_bound"), as_column(upper).alias(
        "upper_bound"
    )
    violations_df = with_previous(
        df.select(*keys, *bounds),
        "lower_bound",
        order_by=[low.desc_nulls_first(), high.desc_nulls_first()],
        partition_by=by,
        name="_next",
        where=~(range_ok & next_ok),
    )
    return violations_df.select(
        *keys,
        low,
        high,
        next_low.alias("next_lower_bound"),
        is_last.alias("is_last_record"),
        range_ok.alias("range_ok"),
        next_ok.alias("next_ok"),
    )
