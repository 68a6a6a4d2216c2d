"""Logistic regression on recent returns to predict if a symbol's mean price rises next minute."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array, asinh, avg, coalesce, col, count_if, exp, lit

from tickloom.catalog import BAR_KEY, DAY_MS, MINUTE_MS
from tickloom.functions.numbers import finite_or_null, relative_change
from tickloom.models.holdout import Backtest, LinearScore, split_time_ms
from tickloom.operators.indicators import value_at
from tickloom.operators.revisions import current_values
from tickloom.operators.timeline import over_nearby_bars
from tickloom.session import checkpoint_frame, run_concurrently

FEATURES = ("last_return", "return_before", "above_recent_mean")

# Scale of the asinh transform: linear for returns well below this, logarithmic for outliers.
_TYPICAL_RETURN = 1e-3
_RECENT_MS = 5 * MINUTE_MS

# Prior strength: the number of pseudo-observations per class that agree with the baseline.
_PRIOR_EXAMPLES = 10.0
_BASELINE = LinearScore(0.0, {"last_return": 1.0})


def direction_examples(prices: DataFrame) -> DataFrame:
    """Build features and a ``rose`` label for each positive price with another a minute later.

    Features use only the current and earlier bars. Undefined features default to 0.
    """
    price = col("value")

    def asinh_return(start_price: Column, end_price: Column) -> Column:
        change = asinh(relative_change(start_price, end_price) / _TYPICAL_RETURN)
        return coalesce(finite_or_null(change), lit(0.0))

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next": value_at(window, MINUTE_MS),
            "previous": value_at(window, -MINUTE_MS),
            "before_previous": value_at(window, -2 * MINUTE_MS),
            "recent_mean": avg(price).over(window.rangeBetween(-_RECENT_MS, 0)),
        }

    bars = over_nearby_bars(
        prices.filter(price > 0), build_window_columns, _RECENT_MS, MINUTE_MS
    )
    return bars.filter(col("next").isNotNull()).select(
        *BAR_KEY,
        (col("next") > price).alias("rose"),
        asinh_return(col("previous"), price).alias("last_return"),
        asinh_return(col("before_previous"), col("previous")).alias("return_before"),
        asinh_return(col("recent_mean"), price).alias("above_recent_mean"),
    )


def backtest_direction(revisions: DataFrame, holdout_ms: int = DAY_MS) -> Backtest:
    """Fit on the price log's training period and predict a ``probability`` per holdout example.

    The baseline scores an example by its last return alone. It also acts as the model's prior,
    whose influence decreases as the training set grows. Fitting is skipped and the baseline is
    used unless the training set contains both classes.
    """
    split_ms = split_time_ms(revisions, holdout_ms)
    examples = checkpoint_frame(direction_examples(current_values(revisions)))
    training_examples = examples.filter(col("timestamp_ms") < split_ms)
    label_counts = _count_labels(training_examples)
    model = _fit(training_examples) if all(label_counts) else _BASELINE
    scored = examples.filter(col("timestamp_ms") > split_ms).withColumn(
        "probability", 1 / (1 + exp(-model.column()))
    )
    predictions = scored.select(*BAR_KEY, "rose", "probability")
    metric_name = "area under the ROC curve"
    return Backtest(
        model,
        all(label_counts),
        sum(label_counts),
        predictions,
        metric_name,
        *_compute_auc_scores(scored),
    )


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(count_if("rose"), count_if(~col("rose"))).first())


def _fit(examples: DataFrame) -> LinearScore:
    def to_training_data(
        df: DataFrame, label: Column, features: list[Column], weight: float
    ) -> DataFrame:
        columns = label.cast("double"), array_to_vector(array(*features)), lit(weight)
        return df.select(*columns).toDF("label", "features", "weight")

    observed = to_training_data(examples, col("rose"), list(map(col, FEATURES)), 1.0)
    prior_features = [
        (2 * col("id") - 1) * _BASELINE.weights.get(name, 0.0) for name in FEATURES
    ]
    prior = to_training_data(
        examples.sparkSession.range(0, 2, 1, 1),
        col("id"),
        prior_features,
        _PRIOR_EXAMPLES,
    )
    estimator = LogisticRegression(
        regParam=0.01, maxIter=25, tol=1e-4, weightCol="weight"
    )
    model = estimator.fit(observed.union(prior))
    return LinearScore(
        model.intercept, dict(zip(FEATURES, map(float, model.coefficients)))
    )


def _compute_auc_scores(scored: DataFrame) -> list[float | None]:
    if not all(_count_labels(scored)):
        return [None, None]
    labelled = scored.withColumn("label", col("rose").cast("double"))
    return run_concurrently(
        scored.sparkSession,
        lambda score_col: BinaryClassificationEvaluator(
            rawPredictionCol=score_col
        ).evaluate(labelled),
        ["probability", "last_return"],
    )
