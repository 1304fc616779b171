"""Helpers for converting arguments to columns.

Wherever the library takes an ``Expression``, a string is parsed as SQL (a column name being the
simplest case), a ``Column`` is used as is, and any other Python value becomes a literal.
"""

import re
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str | bool | int | float | Decimal | date | None

_SORT_ORDER_PATTERN = re.compile(
    r"(?P<value>.+?)(\s+(?P<direction>asc|desc))?(\s+nulls\s+(?P<nulls>first|last))?",
    re.IGNORECASE | re.DOTALL,
)


def literal(value: object) -> Column:
    """Create a literal. A naive ``datetime`` stays naive regardless of the session time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)


def as_column(value: Expression) -> Column:
    """Convert an ``Expression`` to a column."""
    return F.expr(value) if isinstance(value, str) else literal(value)


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return F.col(quoted(name))


def as_name_list(names: str | Iterable[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def lowercase_names(names: str | Iterable[str]) -> set[str]:
    """Return the set of lowercased column names for case-insensitive comparison."""
    return {name.lower() for name in as_name_list(names)}


def parse_sort_orders(orders: Column | str | Iterable[Column | str]) -> list[Column]:
    """Build sort expressions from columns or strings such as ``"captured_at desc"``.

    Strings default to nulls last unless they end in ``nulls first``.
    """
    orders = [orders] if isinstance(orders, Column | str) else orders
    return [
        _parse_sort_order(order) if isinstance(order, str) else order
        for order in orders
    ]


class SortKey(NamedTuple):
    """A sort expression with its direction and null ordering."""

    value: Column
    descending: bool
    nulls_first: bool

    def sorts_after(self, other: Column) -> Column:
        """Return whether the value sorts after ``other``, assuming the two differ."""
        is_after = self.value < other if self.descending else self.value > other
        return F.coalesce(
            is_after, (other if self.nulls_first else self.value).isNull()
        )


def sort_key(order: Column) -> SortKey:
    """Unpack a sort order such as ``F.desc("x")``. PySpark has no public API for this."""
    node = order._jc.node()
    if node.getClass().getSimpleName() != "SortOrder":
        return SortKey(order, descending=False, nulls_first=True)
    value = Column(
        SparkContext.getOrCreate()._jvm.org.apache.spark.sql.Column(node.child())
    )
    direction, nulls = (
        part.toString() for part in (node.sortDirection(), node.nullOrdering())
    )
    return SortKey(value, "Descending" in direction, "NullsFirst" in nulls)


def _parse_sort_order(text: str) -> Column:
    parts = _SORT_ORDER_PATTERN.fullmatch(text.strip())
    method_name = (
        f"{parts['direction'] or 'asc'}_nulls_{parts['nulls'] or 'last'}".lower()
    )
    return getattr(F.expr(parts["value"]), method_name)()
