"""Forecast a symbol's next bar volume with ridge regression on the log volumes of earlier bars."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lag, log, sqrt

from tickloom.catalog import BAR_KEY, DAY_MS, MINUTE_MS
from tickloom.models.holdout import Backtest, LinearScore, split_time_ms
from tickloom.operators.revisions import current_values
from tickloom.operators.timeline import over_preceding_bars
from tickloom.session import checkpoint_frame

BASELINE_BARS = 10

# Window size in bars per feature. Each feature is the trailing mean minus the baseline.
_MEAN_WINDOWS = {"last_bar": 1, "last_few_bars": 3, "long_run": 50}
FEATURES = (*_MEAN_WINDOWS, "log_gap")

# Prior strength: the baseline's weight in the forecast, as a number of training examples.
_PRIOR_EXAMPLES = 10 * len(FEATURES)


def volume_examples(volumes: DataFrame) -> DataFrame:
    """Compute ``log_volume``, baseline and features for positive-volume bars with a predecessor.

    The ``baseline`` is the mean ``log_volume`` of the previous ten bars, regardless of time gaps.
    """
    bars = volumes.filter(col("value") > 0).select(
        *BAR_KEY, log("value").alias("log_volume")
    )

    def build_features(window: WindowSpec) -> dict[str, Column]:
        def trailing_mean(size: int) -> Column:
            return avg("log_volume").over(window.rowsBetween(-size, -1))

        baseline = trailing_mean(BASELINE_BARS)
        gap_ms = col("timestamp_ms") - lag("timestamp_ms").over(window)
        means = {
            name: trailing_mean(size) - baseline for name, size in _MEAN_WINDOWS.items()
        }
        return {"baseline": baseline, **means, "log_gap": log(gap_ms / MINUTE_MS)}

    examples = over_preceding_bars(
        bars, build_features, max(BASELINE_BARS, *_MEAN_WINDOWS.values())
    )
    return examples.filter(col("baseline").isNotNull())


def backtest_volume(revisions: DataFrame, holdout_ms: int = DAY_MS) -> Backtest:
    """Train on the volume log before the holdout period and ``forecast`` each holdout example.

    The model predicts the baseline's residual and is shrunk towards zero, more strongly for
    smaller training sets. No model is fitted with fewer than two training examples.
    """
    is_holdout = col("timestamp_ms") > split_time_ms(revisions, holdout_ms)
    examples = checkpoint_frame(volume_examples(current_values(revisions)))
    training = examples.filter(~is_holdout)
    count = training.count()
    model = _fit(training, count) if count > 1 else LinearScore(0.0, {})
    forecast = (col("baseline") + model.column()).alias("forecast")
    predictions = examples.filter(is_holdout).select(
        *BAR_KEY, "log_volume", "baseline", forecast
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("log_volume"), 2)))

    errors = predictions.agg(rmse("forecast"), rmse("baseline")).first()
    return Backtest(
        model, count > 1, count, predictions, "root mean squared error", *errors
    )


def _fit(examples: DataFrame, num_examples: int) -> LinearScore:
    training = examples.select(
        (col("log_volume") - col("baseline")).alias("label"),
        array_to_vector(array(*FEATURES)).alias("features"),
    )
    model = LinearRegression(regParam=0.01, solver="normal").fit(training)
    shrinkage = num_examples / (num_examples + _PRIOR_EXAMPLES)
    weights = {
        name: shrinkage * float(coef)
        for name, coef in zip(FEATURES, model.coefficients)
    }
    return LinearScore(shrinkage * model.intercept, weights)
