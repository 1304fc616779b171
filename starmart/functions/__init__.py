"""Column functions built from native Spark expressions, with no Python UDFs."""

from starmart.functions.arithmetic import (
    safe_add,
    safe_divide,
    safe_subtract,
    to_cents,
    whole_number,
    width_bucket,
)
from starmart.functions.dates import (
    add_periods,
    calendar_attributes,
    date_key,
    intervals_between,
    month_key,
)
from starmart.functions.geo import haversine_distance
from starmart.functions.text import slugify, slugify_name, surrogate_key
from starmart.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "add_periods",
    "calendar_attributes",
    "date_key",
    "haversine_distance",
    "intervals_between",
    "month_key",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "slugify",
    "slugify_name",
    "surrogate_key",
    "to_cents",
    "url_host",
    "url_parameter",
    "url_path",
    "whole_number",
    "width_bucket",
]
