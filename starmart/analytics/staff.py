"""Sales staff reports: reporting hierarchy, team sales and customer-to-office distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.analytics.base import get_orders_with_totals
from starmart.functions import haversine_distance, whole_number
from starmart.operators import (
    Step,
    ancestors,
    lookup,
    lookup_chain,
    one_row_per_key,
    require_keys,
)
from starmart.sources import Tables


def build_reporting_bridge(employees: DataFrame) -> DataFrame:
    """Map each employee to themselves and every manager above them, with ``distance`` in levels."""
    employee_ids = one_row_per_key(employees, "employee_number")
    edges = lookup(
        employees.select("employee_number", "reports_to"),
        employee_ids,
        on=(whole_number("reports_to"), "employee_number"),
        take={"manager_number": "employee_number"},
        required=True,
    )
    self_edges = employee_ids.selectExpr(
        "*", "employee_number AS manager_number", "0 AS distance"
    )
    return self_edges.unionByName(ancestors(edges, "employee_number", "manager_number"))


def team_sales(raw: Tables) -> DataFrame:
    """Return each employee's own revenue, team size and team revenue.

    A team consists of the employee and all their direct and indirect reports.
    """
    orders = get_orders_with_totals(raw)
    customer_totals = one_row_per_key(
        orders, "customer_number", F.sum("total").alias("total")
    )
    rep_number = whole_number("sales_rep_employee_number").alias("employee_number")
    assignments = require_keys(
        raw["raw_customers"].select(rep_number, "customer_number"), "employee_number"
    )
    accounts = lookup(
        assignments.distinct(),
        customer_totals,
        "customer_number",
        "total",
        required=True,
    )
    rep_revenue = one_row_per_key(
        accounts, "employee_number", F.sum("total").alias("revenue")
    )
    members = lookup(
        build_reporting_bridge(raw["raw_employees"]),
        rep_revenue,
        "employee_number",
        "revenue",
    )
    revenue = F.coalesce("revenue", F.lit(0.0))
    return members.groupBy(F.col("manager_number").alias("employee_number")).agg(
        F.count("*").alias("team_size"),
        F.sum(F.when(F.col("distance") == 0, revenue)).alias("own_revenue"),
        F.sum(revenue).alias("team_revenue"),
    )


def office_distances(raw: Tables) -> DataFrame:
    """Return each customer row's sales rep office and the distance in ``miles`` and ``km``."""
    cities = raw["city_locations"]
    city_join_key = ["city", "country"]
    customers = lookup(
        raw["raw_customers"], cities, city_join_key, ["latitude", "longitude"]
    )
    rep_join_key = (whole_number("sales_rep_employee_number"), "employee_number")
    office_lookups = [
        Step(raw["raw_employees"], on=rep_join_key, take=[]),
        Step(raw["raw_offices"], on="office_code", take=["office_code"]),
        Step(
            cities,
            on=city_join_key,
            take={"office_lat": "latitude", "office_lon": "longitude"},
        ),
    ]
    coordinate_columns = ("latitude", "longitude", "office_lat", "office_lon")
    return lookup_chain(customers, office_lookups, hot_keys=True).select(
        "customer_number",
        "office_code",
        haversine_distance(*coordinate_columns, unit="mi").alias("miles"),
        haversine_distance(*coordinate_columns, unit="km").alias("km"),
    )
