"""Forecast daily order line counts per product line.

A Poisson regression fits trend, seasonality and weekday effects to overall daily totals, which are
far less noisy than a single product line's. The forecast is then allocated by historical share.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.analytics.base import get_product_line_sales
from starmart.analytics.evaluation import Prediction
from starmart.analytics.regression import fit_linear_predictor, one_hot_encode
from starmart.operators import date_spine, lookup, require_keys
from starmart.scratch import pin
from starmart.sources import Tables

_DAYS_IN_YEAR = 365.25
_FOURIER_ORDER = 6
# Regularization is strong while history is too short to separate season from trend, then decays.
_ONE_YEAR_REG_PARAM = 0.02


def forecast_daily_lines(raw: Tables, first_day: date, last_day: date) -> Prediction:
    """Forecast each day from ``first_day`` to ``last_day``, training only on earlier dates.

    Output columns are ``product_line``, ``full_date``, ``actual_lines`` and ``forecast_lines``, for
    every product line with sales before ``first_day``. The baseline is its historical daily mean.
    """
    if last_day < first_day:
        raise ValueError(f"There are no days from {first_day} to {last_day}.")
    sales = require_keys(get_product_line_sales(raw), ["product_line", "order_date"])
    per_day = sales.groupBy("product_line", F.col("order_date").alias("full_date"))
    daily_counts = pin(per_day.agg(F.count("*").alias("lines")), "daily-lines")
    history = daily_counts.where(F.col("full_date") < first_day)

    if history_lines := history.agg(F.sum("lines")).first()[0]:
        history_start = raw["raw_orders"].agg(F.min("order_date")).first()[0]
        scale_factor = (
            _predict_daily_total(history, history_start, first_day) / history_lines
        )
        history_days = (first_day - history_start).days
    else:
        scale_factor, history_days = F.lit(0.0), 1

    grid = (
        history.groupBy("product_line")
        .agg(F.sum("lines").alias("past_lines"))
        .withColumn(
            "full_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
    )
    forecast = lookup(
        grid, daily_counts, ["product_line", "full_date"], "lines"
    ).select(
        "product_line",
        "full_date",
        F.coalesce("lines", F.lit(0)).alias("actual_lines"),
        (F.col("past_lines") * scale_factor).alias("forecast_lines"),
        (F.col("past_lines") / history_days).alias("mean_lines"),
    )
    predictions = F.col("forecast_lines"), F.col("mean_lines")
    errors = forecast.agg(
        *(F.sum(F.abs(F.col("actual_lines") - pred)) for pred in predictions)
    ).first()
    return Prediction(forecast.drop("mean_lines"), "summed absolute error", *errors)


def _predict_daily_total(
    history: DataFrame, history_start: date, first_day: date
) -> Column:
    """Fit the model and return the expected total order line count on ``full_date``."""
    days = date_spine(history.sparkSession, "day", history_start, first_day).toDF(
        "full_date"
    )
    totals = history.groupBy("full_date").agg(F.sum("lines").alias("lines"))
    history_years = (first_day - history_start).days / _DAYS_IN_YEAR
    log_lines = fit_linear_predictor(
        lookup(days, totals, "full_date", "lines").coalesce(1),
        features=_build_features(first_day),
        label=F.coalesce("lines", F.lit(0)),
        family="poisson",
        penalty=_ONE_YEAR_REG_PARAM / history_years**3,
    )
    return F.exp(log_lines)


def _build_features(first_day: date) -> list[Column]:
    """Build one-hot weekday, Fourier seasonality and linear trend features."""
    years = F.datediff("full_date", F.lit(first_day)) / _DAYS_IN_YEAR
    angles = [
        years * (2 * math.pi * harmonic) for harmonic in range(1, _FOURIER_ORDER + 1)
    ]
    weekdays = one_hot_encode(F.weekday("full_date"), range(7))
    return [*weekdays, *map(F.sin, angles), *map(F.cos, angles), years]
