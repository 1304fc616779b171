"""Generalised linear models whose fitted form is a plain column expression."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_hot_encode(value: Column, levels: Iterable[int]) -> list[Column]:
    """One 0-or-1 feature per level of a categorical value."""
    return [(value == level).cast("double") for level in levels]


def fit_linear_predictor(
    rows: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    penalty: float,
    weight: Column | None = None,
) -> Column:
    """Fit a model with MLlib and return its intercept plus the weighted features.

    Applying that expression stays in generated code, where a model's ``transform`` would build a
    vector per row. The L2 ``penalty`` keeps weights finite for features that never vary.
    """
    training = rows.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
        (F.lit(1) if weight is None else weight).cast("double").alias("weight"),
    ).persist()
    try:
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=penalty, tol=1e-4
        ).fit(training)
    finally:
        training.unpersist()
    terms = (
        feature * float(factor) for feature, factor in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
