"""Data quality checks. Each check returns its violations, so an empty result means it passed.

The exceptions are ``equal_rowcount`` and ``fewer_rows_than``, which also return passing groups.
"""

from starmart.quality.comparisons import (
    cardinality_equality,
    equal_rowcount,
    equality,
    fewer_rows_than,
    relationships,
    relationships_where,
)
from starmart.quality.groups import (
    accepted_values,
    at_least_one,
    not_accepted_values,
    not_constant,
    not_null_proportion,
    recency,
    unique,
    unique_combination,
)
from starmart.quality.rows import (
    accepted_range,
    expression_is_true,
    not_empty_string,
    not_null,
)
from starmart.quality.sequences import mutually_exclusive_ranges, sequential_values
from starmart.quality.suite import (
    Check,
    check_report,
    failure_count,
    packaged_checks,
    read_checks,
)

__all__ = [
    "Check",
    "accepted_range",
    "accepted_values",
    "at_least_one",
    "cardinality_equality",
    "check_report",
    "equal_rowcount",
    "equality",
    "expression_is_true",
    "failure_count",
    "fewer_rows_than",
    "mutually_exclusive_ranges",
    "not_accepted_values",
    "not_constant",
    "not_empty_string",
    "not_null",
    "not_null_proportion",
    "packaged_checks",
    "read_checks",
    "recency",
    "relationships",
    "relationships_where",
    "sequential_values",
    "unique",
    "unique_combination",
]
