"""Shared backtesting utilities: a last-day holdout split and evaluation against a baseline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickloom.catalog import DAY_MS
from tickloom.operators.revisions import newest_bar_ms

_REPORT_COLUMN_TYPES = {
    "measure": "string",
    "fitted": "boolean",
    "training_examples": "long",
    "model_result": "double",
    "baseline_result": "double",
}


def split_time_ms(revisions: DataFrame, holdout_ms: int = DAY_MS) -> int:
    """Return the timestamp that separates the training and holdout periods."""
    return (newest_bar_ms(revisions) or 0) - holdout_ms


@dataclass(frozen=True)
class LinearScore:
    """A fitted linear model. It scores with a column expression, so it also works on streams."""

    intercept: float
    weights: Mapping[str, float]

    def column(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


@dataclass(frozen=True)
class Backtest:
    """A model's holdout predictions and its performance against the baseline.

    Attributes:
        fitted: False if the training data was insufficient and the baseline is used as a fallback.
        model_result: The model's metric value. Like ``baseline_result``, it is ``None`` if the
            holdout data is insufficient to compute the metric.
    """

    model: LinearScore
    fitted: bool
    training_examples: int
    predictions: DataFrame
    measure: str
    model_result: float | None
    baseline_result: float | None

    def report(self) -> DataFrame:
        """Return the backtest summary as a single-row DataFrame."""
        values = (
            lit(getattr(self, name)).cast(dtype)
            for name, dtype in _REPORT_COLUMN_TYPES.items()
        )
        return (
            self.predictions.sparkSession.range(0, 1, 1, 1)
            .select(*values)
            .toDF(*_REPORT_COLUMN_TYPES)
        )
