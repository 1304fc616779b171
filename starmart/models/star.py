"""Star schema with five dimensions and two fact tables, using natural or surrogate keys."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from starmart.functions import whole_number
from starmart.models.calendar import (
    build_calendar,
    get_calendar_span,
    date_key_in_span,
    get_order_date_range,
)
from starmart.models.facts import SalesLookups, SalesSkew
from starmart.operators import (
    HotKeys,
    assign_keys,
    lookup,
    lookup_date_keys,
    project,
    require_keys,
)
from starmart.parallel import run_in_parallel
from starmart.sources import Tables

# Each dimension depends on the earlier ones in its chain. Chains are independent of each other.
DIMENSION_CHAINS = (
    ("dim_office", "dim_employee", "dim_customer"),
    ("dim_product",),
    ("dim_date",),
)
DIMENSIONS = tuple(table for chain in DIMENSION_CHAINS for table in chain)
FACTS = ("fact_sales", "fact_payments")
STAR_TABLES = DIMENSIONS + FACTS

_EMPLOYEE_DETAIL_COLUMNS = (
    "employee_number",
    "last_name",
    "first_name",
    "job_title",
    "email",
)
_CUSTOMER_COLUMNS = (
    "customer_number",
    "customer_name",
    "contact_last_name",
    "contact_first_name",
    "phone",
    "city",
    "state",
    "country",
    "credit_limit",
    "sales_rep_employee_key",
)
_PRODUCT_COLUMNS = (
    "product_code",
    "product_name",
    "product_scale",
    "product_vendor",
    "buy_price",
    "msrp",
    "product_line",
    "text_description",
)


class Star(ABC):
    """A star schema over the ``raw`` source tables, with each table built by a method of its name.

    Tables read each other through ``star[name]``. Jobs pass ``stored`` to read upstream tables from
    storage; without it, they are computed on demand as part of the same query.

    An empty order date range raises an error, which prevents a broken extract from overwriting the
    fact tables. If ``require_calendar`` is false, all date keys are null instead.
    """

    def __init__(
        self, raw: Tables, stored: Tables | None = None, require_calendar: bool = True
    ):
        self.raw = raw
        self._require_calendar = require_calendar
        self._stored = stored
        self._unsaved: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if self._stored is not None:
            return self._stored[table]
        if table not in self._unsaved:
            self._unsaved[table] = self.compute(table)
        return self._unsaved[table]

    def compute(self, table: str) -> DataFrame:
        """Build the DataFrame for the named table."""
        return getattr(self, table)()

    @abstractmethod
    def with_key(self, df: DataFrame, key: str) -> DataFrame:
        """Prepend the dimension key. The first column of ``df`` must be the natural key."""

    @abstractmethod
    def dim_date(self) -> DataFrame:
        """Build the date dimension."""

    @abstractmethod
    def dim_employee(self) -> DataFrame:
        """Build the employee dimension, with a null office key for unknown offices."""

    def dim_office(self) -> DataFrame:
        """Build the office dimension from all source rows."""
        return self.with_key(self.raw["raw_offices"], "office_key")

    def dim_customer(self) -> DataFrame:
        """Build the customer dimension, with a null sales rep key for missing or unknown reps."""
        customers = lookup(
            self.raw["raw_customers"],
            self["dim_employee"],
            on=(whole_number("sales_rep_employee_number"), "employee_number"),
            take={"sales_rep_employee_key": "employee_key"},
            hot_keys=self.hot_reps,
        )
        return self.with_key(project(customers, _CUSTOMER_COLUMNS), "customer_key")

    def dim_product(self) -> DataFrame:
        """Build the product dimension, including the product line description."""
        products = lookup(
            self.raw["raw_products"],
            self.raw["raw_productlines"],
            on="product_line",
            take="text_description",
        )
        return self.with_key(project(products, _PRODUCT_COLUMNS), "product_key")

    def fact_payments(self) -> DataFrame:
        """Build the payments fact: one row per payment whose customer and date keys resolve."""
        payments = self.raw["raw_payments"]
        dated_df, customers, hot_keys = run_in_parallel(
            payments.sparkSession,
            partial(self.add_date_keys, payments, {"payment_date_key": "payment_date"}),
            lambda: self["dim_customer"],
            partial(HotKeys.on, "customer_number", payments, self._keys_of("customer")),
        )
        joined_df = lookup(
            dated_df,
            customers,
            "customer_number",
            "customer_key",
            True,
            hot_keys=hot_keys,
        )
        keys = ["payment_date_key", "customer_key"]
        return require_keys(joined_df, keys).select(*keys, "check_number", "amount")

    def fact_sales(self) -> DataFrame:
        """Build the sales fact: one row per order line, with six dimension keys, amount and profit."""
        return self.dated_sales().drop("order_date")

    def dated_sales(self) -> DataFrame:
        """Build the sales fact with the source ``order_date``, which the date key may not preserve."""
        orders = self.raw["raw_orders"]
        lines = self.raw["raw_orderdetails"]
        key_tables = self._keys_of("customer"), self._keys_of("product")
        detect_skew = partial(SalesSkew.of, orders, lines, *key_tables)
        lookups, skew = run_in_parallel(
            orders.sparkSession, self.sales_lookups, detect_skew
        )
        return lookups.facts(orders, lines, skew)

    def sales_lookups(self) -> SalesLookups:
        """Build the dimension lookups that turn orders and order lines into sales facts."""
        return SalesLookups.of(self, self.add_date_keys)

    def add_date_keys(self, df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
        """Add a date key column for each role, null if the date is not in the date dimension."""
        return lookup_date_keys(df, self["dim_date"], roles)

    @cached_property
    def hot_reps(self) -> HotKeys:
        """Employee numbers too frequent for one task on either side of the customer-employee join."""
        rep_keys = self.raw["raw_customers"].select(
            whole_number("sales_rep_employee_number")
        )
        return HotKeys.between(
            rep_keys, self._keys_of("employee").select("employee_number")
        )

    def _keys_of(self, entity: str) -> DataFrame:
        """Return a materialized table with a dimension's natural keys, for cheap sampling."""
        return (
            self.raw[f"raw_{entity}s"]
            if self._stored is None
            else self[f"dim_{entity}"]
        )


class NaturalStar(Star):
    """Star schema with natural keys. Sales rows are retained with null for unresolved keys."""

    def with_key(self, df: DataFrame, key: str) -> DataFrame:
        """Copy the natural key into the dimension key column."""
        return project(df, [key, *df.columns], {key: df.columns[0]})

    def stg_date_range(self) -> DataFrame:
        """Return the earliest and latest order dates."""
        return get_order_date_range(self.raw["raw_orders"])

    def dim_date(self) -> DataFrame:
        """Build the date dimension over the order date range, end exclusive. Sunday is day 1."""
        return build_calendar(
            self["stg_date_range"].sparkSession, self._span, "sunday1"
        )

    def sales_lookups(self) -> SalesLookups:
        """Build the sales lookups, reusing ``hot_reps`` since rep keys equal employee numbers."""
        spark = self["stg_date_range"].sparkSession
        hot_reps, _ = run_in_parallel(spark, lambda: self.hot_reps, lambda: self._span)
        return SalesLookups.of(self, self.add_date_keys, hot_reps)

    def add_date_keys(self, df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
        """Derive date keys without a join, since the date dimension has no gaps."""
        return df.withColumns(
            {key: date_key_in_span(self._span, column) for key, column in roles.items()}
        )

    def dim_employee(self) -> DataFrame:
        """Build the employee dimension, with a null office key and code for unknown offices."""
        office_cols = ["office_key", "office_code"]
        employees = lookup(
            self.raw["raw_employees"], self["dim_office"], "office_code", office_cols
        )
        columns = [
            "employee_key",
            "office_key",
            *_EMPLOYEE_DETAIL_COLUMNS,
            "office_code",
            "reports_to",
        ]
        return project(employees, columns, {"employee_key": "employee_number"})

    @cached_property
    def _span(self) -> tuple[date, int]:
        date_range = self["stg_date_range"]
        return get_calendar_span(
            date_range, include_end=False, required=self._require_calendar
        )


class GeneratedStar(Star):
    """Star schema with surrogate keys. Sales rows with unresolved required keys are dropped."""

    def with_key(self, df: DataFrame, key: str) -> DataFrame:
        """Assign surrogate keys in natural key order, so the same source yields the same keys."""
        return assign_keys(df, key)

    def dim_date(self) -> DataFrame:
        """Build the date dimension over the order date range, end inclusive. Monday is day 0."""
        date_range = get_order_date_range(self.raw["raw_orders"])
        span = get_calendar_span(
            date_range, include_end=True, required=self._require_calendar
        )
        return build_calendar(date_range.sparkSession, span, "monday0")

    def dim_employee(self) -> DataFrame:
        """Build the employee dimension, replacing the office code with the office key."""
        employees = lookup(
            self.raw["raw_employees"],
            self["dim_office"],
            on="office_code",
            take="office_key",
        )
        columns = [
            *_EMPLOYEE_DETAIL_COLUMNS,
            "office_key",
            "reports_to_employee_number",
        ]
        projected_df = project(
            employees, columns, {"reports_to_employee_number": "reports_to"}
        )
        return self.with_key(projected_df, "employee_key")

    def dated_sales(self) -> DataFrame:
        """Return the sales whose order date, product and customer keys all resolve."""
        sales = super().dated_sales()
        return require_keys(sales, ["order_date_key", "product_key", "customer_key"])
