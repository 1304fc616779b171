"""Schedulable jobs that read sources, apply the models and write the results."""

from starmart.plans.builds import (
    build_star_bulk,
    build_star_elt,
    build_star_etl,
    daily_summary,
    publish_natural_star,
    refresh_star,
    star_summary,
)
from starmart.plans.checking import run_suite
from starmart.plans.file_loads import bad_lines, load_files, loaded_rows
from starmart.plans.incremental import (
    landed_orders,
    read_sales_fact,
    refresh_sales_fact,
    store_sales_fact,
)
from starmart.plans.quarantine import quarantine_dropped_rows
from starmart.plans.stages import Retry

__all__ = [
    "Retry",
    "bad_lines",
    "build_star_bulk",
    "build_star_elt",
    "build_star_etl",
    "daily_summary",
    "landed_orders",
    "load_files",
    "loaded_rows",
    "publish_natural_star",
    "quarantine_dropped_rows",
    "read_sales_fact",
    "refresh_sales_fact",
    "refresh_star",
    "run_suite",
    "star_summary",
    "store_sales_fact",
]
