"""General-purpose DataFrame operators."""

from starmart.operators.cleaning import (
    cast_nullable_int,
    empty_to_null,
    require_keys,
    sanitize_strings,
)
from starmart.operators.hierarchy import ancestors
from starmart.operators.joins import (
    Step,
    join_header_lines,
    lookup,
    lookup_chain,
    lookup_date_keys,
    near_keys,
    one_row_per_key,
    rows_with_keys,
)
from starmart.operators.ordering import assign_keys, deduplicate, with_previous
from starmart.operators.projection import (
    columns_except,
    columns_of,
    project,
    select_except,
)
from starmart.operators.reshape import group_by_first, pivot, unpivot
from starmart.operators.series import EmptySeriesError, date_spine, generate_series
from starmart.operators.skew import HotKeys
from starmart.operators.unions import union_all, union_tables
from starmart.operators.values import column_values, single_value

__all__ = [
    "EmptySeriesError",
    "HotKeys",
    "Step",
    "ancestors",
    "assign_keys",
    "cast_nullable_int",
    "column_values",
    "columns_except",
    "columns_of",
    "date_spine",
    "deduplicate",
    "empty_to_null",
    "generate_series",
    "group_by_first",
    "join_header_lines",
    "lookup",
    "lookup_chain",
    "lookup_date_keys",
    "near_keys",
    "one_row_per_key",
    "pivot",
    "project",
    "require_keys",
    "rows_with_keys",
    "sanitize_strings",
    "select_except",
    "single_value",
    "union_all",
    "union_tables",
    "unpivot",
    "with_previous",
]
