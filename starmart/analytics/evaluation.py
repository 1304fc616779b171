"""Model predictions and their held-out evaluation metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Prediction:
    """Predicted ``rows``, with the held-out errors of the model and a constant baseline.

    The errors are ``None`` when no labels are available.
    """

    rows: DataFrame
    measure: str
    model_error: float | None
    constant_error: float | None

    def figures(self) -> dict[str, float | None]:
        """Return the model and baseline errors, keyed by metric name."""
        return {
            f"held-out {self.measure} of the model": self.model_error,
            f"held-out {self.measure} of a constant guess": self.constant_error,
        }
