"""Sales fact joins, measures and layout, shared by both star schemas, refresh and streaming.

In this module, ``dimensions`` maps table names to the star schema's dimension tables.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key, month_key
from starmart.operators import (
    HotKeys,
    join_header_lines,
    lookup,
    lookup_date_keys,
    project,
)
from starmart.parallel import run_in_parallel
from starmart.scratch import pin
from starmart.sizes import fits_broadcast
from starmart.sources import Tables

SALES_COLUMNS = (
    "order_date_key",
    "shipped_date_key",
    "product_key",
    "customer_key",
    "employee_key",
    "office_key",
    "order_number",
    "order_line_number",
    "order_status",
    "quantity_ordered",
    "price_each",
    "total_line_amount",
    "profit",
)

# Supported sales fact partition columns, mapped to the functions that derive them from a date.
SALES_PERIODS = {"order_month": month_key, "order_day": date_key}
DEFAULT_PERIOD = "order_month"

# Adds role-playing date keys to a DataFrame, given a mapping of key column to date column.
AddDateKeys = Callable[[DataFrame, Mapping[str, str]], DataFrame]

_CUSTOMER_KEYS = ("customer_key", "employee_key", "office_key")


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add ``total_line_amount`` and ``profit`` (based on ``buy_price``) to each order line."""
    quantity = F.col("quantity_ordered")
    price = F.col("price_each")
    return lines.withColumns(
        {
            "total_line_amount": quantity * price,
            "profit": (price - F.col("buy_price")) * quantity,
        }
    )


def with_period(sales: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Add the sales fact's partition column. Rows with a null ``order_date`` go to partition 0."""
    return sales.withColumn(
        period, F.coalesce(SALES_PERIODS[period]("order_date"), F.lit(0))
    )


class SalesSkew(NamedTuple):
    """Hot keys for the sales fact's three large joins."""

    customers: HotKeys
    products: HotKeys
    orders: HotKeys

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        lines: DataFrame,
        customers: DataFrame,
        products: DataFrame,
    ) -> "SalesSkew":
        """Detect hot keys by sampling the join keys of the four tables."""
        hot_keys = run_in_parallel(
            orders.sparkSession,
            partial(HotKeys.on, "customer_number", orders, customers),
            partial(HotKeys.on, "product_code", lines, products),
            partial(HotKeys.on, "order_number", lines, orders),
        )
        return cls(*hot_keys)


class SalesLookups(NamedTuple):
    """Dimension lookups for the sales fact, pruned to the required columns and materialized once.

    Materializing makes sampling cheap and lets Spark tell if they are small enough to broadcast.
    """

    customers: DataFrame
    products: DataFrame
    add_date_keys: AddDateKeys

    @classmethod
    def of(
        cls,
        dimensions: Tables,
        add_date_keys: AddDateKeys | None = None,
        sales_rep_hot_keys: HotKeys | bool = True,
    ) -> "SalesLookups":
        """Prepare the lookups. By default, date keys come from the ``dim_date`` table."""
        customers = lookup(
            dimensions["dim_customer"],
            dimensions["dim_employee"],
            on=("sales_rep_employee_key", "employee_key"),
            take=["employee_key", "office_key"],
            hot_keys=sales_rep_hot_keys,
        )
        products = project(
            dimensions["dim_product"], ["product_code", "product_key", "buy_price"]
        )
        materialized_dfs = run_in_parallel(
            products.sparkSession,
            partial(
                pin,
                project(customers, ["customer_number", *_CUSTOMER_KEYS]),
                "customer-keys",
            ),
            partial(pin, products, "product-costs"),
        )

        def add_dim_date_keys(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
            return lookup_date_keys(df, dimensions["dim_date"], roles)

        return cls(*materialized_dfs, add_date_keys or add_dim_date_keys)

    def keyed_orders(
        self, orders: DataFrame, hot_keys: HotKeys | bool = True
    ) -> DataFrame:
        """Return order headers with date, customer, employee and office keys (null if unmatched).

        These keys are the same for all lines of an order, so they are looked up once per header.
        """
        keyed_df = lookup(
            orders, self.customers, "customer_number", _CUSTOMER_KEYS, hot_keys=hot_keys
        )
        roles = {"order_date_key": "order_date", "shipped_date_key": "shipped_date"}
        columns = [
            "order_number",
            *roles,
            *_CUSTOMER_KEYS,
            "order_date",
            "order_status",
        ]
        return project(
            self.add_date_keys(keyed_df, roles), columns, {"order_status": "status"}
        )

    def costed_lines(
        self, lines: DataFrame, hot_keys: HotKeys | bool = True
    ) -> DataFrame:
        """Add the product key and cost to each order line (null if unmatched)."""
        product_columns = ["product_key", "buy_price"]
        return lookup(
            lines, self.products, "product_code", product_columns, hot_keys=hot_keys
        )

    def facts(
        self, orders: DataFrame, lines: DataFrame, skew: SalesSkew | None = None
    ) -> DataFrame:
        """Return ``SALES_COLUMNS`` and the source ``order_date`` for each line of ``orders``.

        The join order keeps shuffled rows narrow. Products are joined last if they can be
        broadcast, and otherwise before the header columns are added.
        """
        skew = skew or SalesSkew.of(orders, lines, self.customers, self.products)
        headers = self.keyed_orders(orders, skew.customers)
        join_headers = partial(
            join_header_lines, headers, on="order_number", hot_keys=skew.orders
        )
        if fits_broadcast(self.products):
            sales = self.costed_lines(join_headers(lines), hot_keys=False)
        else:
            sales = join_headers(self.costed_lines(lines, skew.products))
        return project(with_line_measures(sales), [*SALES_COLUMNS, "order_date"])
