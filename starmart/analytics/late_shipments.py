"""Predict which orders will ship after their required date.

Fits a logistic regression on features known at order time: days allowed, month, weekday and
customer country. Orders are pre-aggregated by these features, so training iterates over a table
whose size does not depend on the number of orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.analytics.evaluation import Prediction
from starmart.analytics.regression import fit_linear_predictor, one_hot_encode
from starmart.operators import lookup, one_row_per_key, require_keys
from starmart.scratch import pin
from starmart.sources import Tables

_PREDICTOR_COLUMNS = ("country", "month", "weekday", "days_allowed")

# Cap the lead time: anything longer is effectively no deadline.
_MAX_DAYS_ALLOWED = 365

# Prior weight, in orders, for smoothing each country's late rate toward the overall rate.
_COUNTRY_PRIOR_ORDERS = 10


def predict_late_shipments(raw: Tables, split_date: date) -> Prediction:
    """Train on shipped orders placed before ``split_date`` and score all orders from that date on.

    Output columns are ``order_number``, ``order_date``, ``is_late`` (null until shipped) and
    ``late_probability``.
    """
    orders = _enrich_orders(raw)
    history = require_keys(orders.where(F.col("order_date") < split_date), "is_late")
    counts = F.count("*").alias("orders"), F.count_if("is_late").alias("late")
    training_counts = pin(
        history.groupBy(*_PREDICTOR_COLUMNS).agg(*counts), "shipment-history"
    )
    order_count, late_count = training_counts.agg(
        F.sum("orders"), F.sum("late")
    ).first()
    late_rate = late_count / order_count if order_count else 0.5

    holdout = orders.where(F.col("order_date") >= split_date)
    if order_count and 0 < late_rate < 1:
        risks = _compute_country_risks(training_counts, late_rate)
        log_odds = fit_linear_predictor(
            lookup(training_counts, risks, "country", "country_risk"),
            features=_build_features(),
            label=F.col("late") / F.col("orders"),
            weight=F.col("orders"),
            family="binomial",
            penalty=1 / order_count,
        )
        holdout = lookup(holdout, risks, "country", "country_risk")
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit(late_rate)

    columns = (
        "order_number",
        "order_date",
        "is_late",
        probability.alias("late_probability"),
    )
    scored = pin(holdout.select(*columns), "late-shipments")
    label = F.col("is_late").cast("double")
    predictions = F.col("late_probability"), F.lit(late_rate)
    errors = scored.agg(*(F.avg((label - pred) ** 2) for pred in predictions)).first()
    return Prediction(scored, "mean squared error", *errors)


def _enrich_orders(raw: Tables) -> DataFrame:
    country = F.min(F.lower(F.trim("country"))).alias("country")
    countries = one_row_per_key(raw["raw_customers"], "customer_number", country)
    orders = require_keys(raw["raw_orders"], ["order_date", "required_date"])
    days_allowed = F.greatest(F.datediff("required_date", "order_date"), F.lit(0))
    return lookup(orders, countries, "customer_number", "country").select(
        "order_number",
        "order_date",
        "country",
        F.month("order_date").alias("month"),
        F.weekday("order_date").alias("weekday"),
        F.least(days_allowed, F.lit(_MAX_DAYS_ALLOWED)).alias("days_allowed"),
        (F.col("shipped_date") > F.col("required_date")).alias("is_late"),
    )


def _compute_country_risks(training_counts: DataFrame, late_rate: float) -> DataFrame:
    """Target-encode each country as its smoothed log odds of lateness minus the overall log odds."""
    prior_weight = _COUNTRY_PRIOR_ORDERS
    smoothed_rate = (F.sum("late") + prior_weight * late_rate) / (
        F.sum("orders") + prior_weight
    )
    risk = _log_odds(smoothed_rate) - _log_odds(F.lit(late_rate))
    return one_row_per_key(training_counts, "country", risk.alias("country_risk"))


def _build_features() -> list[Column]:
    return [
        F.log1p("days_allowed"),
        F.coalesce("country_risk", F.lit(0.0)),
        *one_hot_encode(F.col("month"), range(1, 13)),
        *one_hot_encode(F.col("weekday"), range(7)),
    ]


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
