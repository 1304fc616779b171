"""Tests on a small synthetic extract, with expected results calculated by hand rather than in SQL.

Sales rep 10 is duplicated with different offices, and product B with different costs. Order 102 has
an unknown customer, order 103 has no lines, one line has an unknown product and one an unknown order.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from starmart.analytics import receivables, reconciliation, sales, staff
from starmart.models import GeneratedStar, NaturalStar
from starmart.models.history import build_status_history
from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import align_by_name
from tests.support import assert_rows_equal, make_df, jan

ORDER_SCHEMA = "order_number int, order_date date, status string"


def table(name, schema, *rows):
    return align_by_name(make_df(schema, *rows), StructType.fromDDL(SCHEMAS[name]))


@pytest.fixture(scope="module")
def raw(spark):
    table_specs = {
        "raw_offices": ("office_code string", "N", "S"),
        "raw_productlines": ("product_line string", "Cars"),
        "raw_employees": (
            "employee_number int, office_code string, reports_to int",
            (1, "N", None),
            (10, "N", 1),
            (10, "S", 1),
            (20, "S", 10),
        ),
        "raw_customers": (
            "customer_number int, sales_rep_employee_number int, credit_limit int",
            (7, 10, 100),
            (8, 20, 50),
            (9, None, None),
        ),
        "raw_products": (
            "product_code string, product_line string, buy_price int",
            ("A", "Cars", 6),
            ("B", "Ships", 1),
            ("B", "Ships", 7),
        ),
        "raw_orders": (
            f"{ORDER_SCHEMA}, shipped_date date, customer_number int",
            (100, jan(1), "Shipped", jan(3), 7),
            (101, jan(2), "Open", None, 8),
            (102, jan(4), "Shipped", jan(5), 99),
            (103, jan(5), "Open", None, 9),
        ),
        "raw_orderdetails": (
            "order_number int, order_line_number int, product_code string, quantity_ordered int,"
            " price_each int",
            (100, 1, "A", 2, 10),
            (101, 1, "B", 3, 5),
            (101, 2, "?", 1, 4),
            (102, 1, "A", 1, 8),
            (999, 1, "A", 5, 20),
        ),
        "raw_payments": (
            "customer_number int, payment_date date, amount int",
            (7, jan(2), 5),
            (8, jan(9), 19),
            (99, jan(2), 1),
        ),
    }
    return {name: table(name, *spec) for name, spec in table_specs.items()}


def test_natural_star_fact_tables(raw):
    star = NaturalStar(raw)
    first_order_rows = [
        (20240101, 20240103, "A", 7, 10, office, 100, 1, "Shipped", 2, 10.0, 20.0, 8.0)
        for office in "NNSS"
    ]
    other_order_rows = [
        (20240102, None, "B", 8, 20, "S", 101, 1, "Open", 3, 5.0, 15.0, 12.0),
        (20240102, None, "B", 8, 20, "S", 101, 1, "Open", 3, 5.0, 15.0, -6.0),
        (20240102, None, None, 8, 20, "S", 101, 2, "Open", 1, 4.0, 4.0, None),
        (20240104, None, "A", None, None, None, 102, 1, "Shipped", 1, 8.0, 8.0, 2.0),
    ]
    assert_rows_equal(star["fact_sales"], first_order_rows + other_order_rows)
    assert_rows_equal(star["fact_payments"], [(20240102, 7, None, 5.0)] * 2)


def test_generated_star_fact_sales(raw):
    assert_rows_equal(
        GeneratedStar(raw)["fact_sales"],
        [
            (20240101, 20240103, 1, 1, 2, 1, 100, 1, "Shipped", 2, 10.0, 20.0, 8.0),
            (20240101, 20240103, 1, 2, 3, 2, 100, 1, "Shipped", 2, 10.0, 20.0, 8.0),
            (20240102, None, 2, 3, 4, 2, 101, 1, "Open", 3, 5.0, 15.0, 12.0),
            (20240102, None, 3, 3, 4, 2, 101, 1, "Open", 3, 5.0, 15.0, -6.0),
        ],
    )


@pytest.mark.parametrize(
    "report", [sales.sales_by_year_and_line, sales.unbuilt_sales_by_year_and_line]
)
def test_sales_by_year_and_line(raw, report):
    expected = [(2024, "Cars", 5, 88.0, 34.0), (2024, "Ships", 2, 30.0, 6.0)]
    assert_rows_equal(report(NaturalStar(raw)), [*expected, (2024, None, 1, 4.0, None)])


def test_star_schema_reconciliation(raw):
    assert_rows_equal(
        reconciliation.reconcile_stars(raw), [(jan(1), 8, 4, 4, 122.0, 70.0)]
    )


def test_customer_balances(raw):
    amount_cols = [
        "credit_limit",
        "ordered",
        "paid",
        "balance",
        "headroom",
        "paid_share",
    ]
    cast_exprs = (f"double({column})" for column in amount_cols)
    actual_df = receivables.compute_customer_balances(raw).selectExpr(
        "customer_number", *cast_exprs
    )
    expected = [
        (7, 100.0, 20.0, 5.0, 15.0, 85.0, 0.25),
        (8, 50.0, 19.0, 19.0, 0.0, 50.0, 1.0),
    ]
    assert_rows_equal(actual_df, [*expected, (9, None, 0.0, 0.0, 0.0, 0.0, None)])


def test_ageing_ignores_payments_after_report_date(raw):
    expected = [
        (7, jan(1), Decimal(20), Decimal(15), 4),
        (8, jan(2), Decimal(19), Decimal(19), 3),
    ]
    unknown_customer_row = (99, jan(4), Decimal(8), Decimal(8 - 1), 1)
    assert_rows_equal(
        receivables.get_open_charges(raw), [*expected, unknown_customer_row]
    )


def test_team_sales(raw):
    expected = [(1, 3, 0.0, 39.0), (10, 2, 20.0, 39.0), (20, 1, 19.0, 19.0)]
    assert_rows_equal(staff.team_sales(raw), expected)


def test_source_key_profile(raw):
    profile = {
        row[0]: row[1:] for row in reconciliation.profile_source_keys(raw).collect()
    }
    assert profile["raw_employees"] == (4, 0, 3, 1, 1, 2)
    assert profile["raw_orderdetails"] == (5, 0, 5, 0, 0, 1)
    assert profile["raw_payments"] == (3, 3, 0, 0, 0, 0)


def test_sales_waterfall(raw):
    assert_rows_equal(
        reconciliation.build_sales_waterfall(raw),
        [
            (1, "source_lines", 5, 147.0),
            (2, "without_order", -1, -100.0),
            (3, "repeated_order", 0, 0.0),
            (4, "repeated_customer_or_rep", 3, 60.0),
            (5, "repeated_product", 1, 15.0),
        ],
    )


def test_status_history_follows_capture_time_and_ignores_consecutive_duplicates():
    days = [datetime(2024, 1, day) for day in (1, 2, 3, 4)]
    updates_df = table(
        "order_updates",
        "update_id int, captured_at timestamp_ntz, order_number int, status string",
        (1, days[0], 5, "Open"),
        (2, days[3], 5, "Open"),
        (3, days[1], 5, "Open"),
        *[(4, days[2], 5, "On Hold")] * 2,
        (5, days[0], None, "Open"),
    )
    intervals = [
        ("Open", days[0], days[2]),
        ("On Hold", days[2], days[3]),
        ("Open", days[3], None),
    ]
    assert_rows_equal(
        build_status_history(updates_df), [(5, *interval) for interval in intervals]
    )


def test_required_lookback_for_changed_orders():
    # Jan 20 has no date key and Jan 19 has no sales, so the refresh lookback is measured from Jan 17.
    unchanged = [
        (1, jan(20), "a"),
        (2, jan(19), "a"),
        (3, jan(17), "a"),
        (3, date(2020, 1, 1), "a"),
    ]
    cases = {
        "gains a row": ([(4, jan(1), "a")], [(4, jan(1), "a"), (4, jan(16), "b")]),
        "loses a row": ([(5, jan(15), "a"), (5, jan(15), "b")], [(5, jan(15), "a")]),
        "is repeated": ([(6, jan(14), "a")], [(6, jan(14), "a")] * 2),
        "is removed": ([(7, jan(13), "a")], []),
        "is added": ([], [(8, jan(25), "a"), (9, None, "a"), (None, jan(1), "a")]),
    }
    before_df, after_df = (
        table(
            "raw_orders",
            ORDER_SCHEMA,
            *unchanged,
            *(row for case in cases.values() for row in case[i]),
        )
        for i in (0, 1)
    )
    actual_df = reconciliation.compute_required_lookback(
        before_df, after_df, make_df("order_number bigint", 1, 3)
    )
    changed = [(1, 0, 1, 0), (2, 0, 1, 0), (3, 0, 1, 0)]
    assert_rows_equal(
        actual_df, [(0, 1, 0, 0), *changed, (4, 0, 0, 1), (None, 1, 0, 0)]
    )
