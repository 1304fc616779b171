"""Shared utilities for the two text classifiers: sampling, optimisation and model persistence."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.files import Location

Parameters = dict[str, np.ndarray]

_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.97


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Deterministically sample up to ``limit`` documents as ``doc_id``, ``label`` and ``text``.

    Rows with a null id or label are dropped. Ids are deduplicated, keeping the highest label and
    the first text in byte order.
    """
    valid_df = labels_df.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    candidates_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    candidates_df = candidates_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    sample_df = candidates_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts_df = docs_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def save_parameters(spark: SparkSession, path: str, parameters: Parameters) -> None:
    """Save model parameters losslessly to a JSON file, which must not already exist."""
    file = Location(spark, path)
    if file.exists():
        raise FileExistsError(f"{path} exists already.")
    arrays = {
        name: [array.tolist(), array.dtype.str] for name, array in parameters.items()
    }
    file.write_text(json.dumps(arrays))


def load_parameters(spark: SparkSession, path: str) -> Parameters:
    """Load model parameters written by ``save_parameters``."""
    arrays = json.loads(Location(spark, path).read_text())
    return {name: np.array(values, dtype) for name, (values, dtype) in arrays.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def minimise_with_adam(
    parameters: Parameters,
    gradient_fn: Callable[[], Parameters],
    num_steps: int,
    learning_rate: float,
    non_negative: str | None = None,
) -> None:
    """Optimise ``parameters`` in place using Adam, with cosine learning rate decay to zero."""
    first_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, num_steps + 1):
        step_size = learning_rate * (1 + np.cos(np.pi * (step - 1) / num_steps)) / 2
        step_size *= np.sqrt(1 - _ADAM_BETA2**step) / (1 - _ADAM_BETA1**step)
        for name, gradient in gradient_fn().items():
            first_moments[name] += (1 - _ADAM_BETA1) * (gradient - first_moments[name])
            second_moments[name] += (1 - _ADAM_BETA2) * (
                gradient**2 - second_moments[name]
            )
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
        if non_negative:
            parameters[non_negative].clip(min=0, out=parameters[non_negative])
