"""Tests for model performance on the held-out day and the absence of look-ahead bias."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from tests.builders import create_df, minute_ms, revisions, collect_sorted_rows
from tickloom.catalog import BAR_KEY, DAY_MS, MINUTE_MS, PRICE, VOLUME
from tickloom.models.direction import backtest_direction
from tickloom.models.regimes import FEATURES, find_regimes
from tickloom.models.volume import backtest_volume
from tickloom.operators.revisions import current_bars
from tickloom.plans.learning import queries
from tickloom.sources.dataset import Dataset

KEY = list(BAR_KEY)
WIDE_BAR_SCHEMA = (
    "symbol string, timestamp_ms long, trade_count long, total_trade_volume double, "
    "rolling_avg_price double, price_momentum double"
)


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def store(spark, request):
    return Dataset(spark, request.getfixturevalue(request.param)).store


def get_positive_bars(log: pd.DataFrame) -> pd.DataFrame:
    """Return current bars with positive values, sorted by symbol and time, with a held-out flag."""
    sorted_log = log.dropna(subset="symbol").sort_values(
        [*KEY, "batch_id", "record_id"]
    )
    bars = sorted_log.drop_duplicates(KEY, keep="last").query("value > 0")
    return bars.assign(held_out=bars.timestamp_ms > log.timestamp_ms.max() - DAY_MS)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_direction_forecast_is_no_worse_than_last_return_baseline(store):
    bars = get_positive_bars(store.revisions(PRICE).toPandas())
    for name, offset_ms in [("next", -MINUTE_MS), ("previous", MINUTE_MS)]:
        shifted_bars = bars[KEY].assign(
            timestamp_ms=bars.timestamp_ms + offset_ms, **{name: bars.value}
        )
        bars = bars.merge(shifted_bars, how="left")
    examples = bars[bars.held_out & bars.next.notna()]

    backtest = backtest_direction(store.revisions(PRICE))
    scored = backtest.predictions.toPandas().merge(
        examples, on=KEY, how="outer", validate="1:1"
    )
    assert (scored.rose == (scored.next > scored.value)).all() and len(scored) == len(
        examples
    )
    assert scored.probability.between(0, 1).all()
    model_auc = area_under_curve(scored.probability, scored.rose)
    baseline_auc = area_under_curve(
        (scored.value / scored.previous - 1).fillna(0), scored.rose
    )
    assert model_auc >= baseline_auc - 0.02
    reported_aucs = backtest.model_result, backtest.baseline_result
    assert reported_aucs == pytest.approx((model_auc, baseline_auc), abs=0.005)


def test_volume_forecast_is_no_worse_than_ten_bar_moving_average(store):
    bars = get_positive_bars(store.revisions(VOLUME).toPandas())
    log_volumes = np.log(bars.value).groupby(bars.symbol)
    bars["mean_of_ten"] = log_volumes.transform(
        lambda v: v.shift().rolling(10, min_periods=1).mean()
    )
    examples = bars[bars.held_out & bars.mean_of_ten.notna()]

    backtest = backtest_volume(store.revisions(VOLUME))
    scored = backtest.predictions.toPandas().merge(
        examples, on=KEY, how="outer", validate="1:1"
    )
    np.testing.assert_allclose(scored.baseline, scored.mean_of_ten, atol=1e-9)
    np.testing.assert_allclose(scored.log_volume, np.log(scored.value), atol=1e-12)
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((scored[name].to_numpy() - scored.log_volume.to_numpy()) ** 2))
        for name in ("forecast", "baseline")
    )
    assert model_rmse <= baseline_rmse
    assert (backtest.model_result, backtest.baseline_result) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


@pytest.mark.parametrize(
    ("backtest", "prediction", "first_changed"),
    [(backtest_direction, "probability", 1_801), (backtest_volume, "forecast", 1_800)],
)
def test_predictions_do_not_depend_on_future_data(
    spark, backtest, prediction, first_changed
):
    rng = random.Random(7)
    log = [("A", start, rng.uniform(1, 2)) for start in range(2_000)]
    perturbed_log = [
        (s, start, 99 if start >= first_changed else value) for s, start, value in log
    ]

    def get_predictions_up_to_cutoff(rows) -> list[float]:
        predictions = backtest(revisions(spark, rows)).predictions
        prediction_rows = collect_sorted_rows(predictions, "timestamp_ms", prediction)
        return [
            value for time_ms, value in prediction_rows if time_ms <= minute_ms(1_800)
        ]

    assert get_predictions_up_to_cutoff(perturbed_log) == pytest.approx(
        get_predictions_up_to_cutoff(log), abs=1e-9
    )


def test_model_falls_back_to_baseline_with_insufficient_training_data(spark):
    rng = random.Random(1)
    log = revisions(
        spark, [("A", m, rng.uniform(1, 2)) for m in [0, 1, *range(2_000, 2_050)]]
    )
    for backtest in (backtest_direction(log), backtest_volume(log)):
        assert backtest.model_result == pytest.approx(backtest.baseline_result)
        assert backtest.predictions.count() >= 49
        assert collect_sorted_rows(
            backtest.report(), "fitted", "training_examples"
        ) == [(False, 1)]


def test_model_fits_on_small_training_set(spark):
    training_rows = [("A", start, 1 + start % 2) for start in range(6)]
    log = revisions(spark, [*training_rows, ("A", 2_000, 1), ("A", 2_001, 2)])
    for backtest in (backtest_direction(log), backtest_volume(log)):
        assert collect_sorted_rows(
            backtest.report(), "fitted", "training_examples"
        ) == [(True, 5)]
        assert np.count_nonzero(list(backtest.model.weights.values())) > 1


@pytest.mark.parametrize(
    "plan", [queries.price_direction_forecast, queries.volume_forecast]
)
def test_forecast_writes_report(spark, odd_dir, folder, plan):
    plan(spark, odd_dir, report_path=f"{folder}/report")
    (report,) = spark.read.parquet(f"{folder}/report").collect()
    assert report.fitted and report.model_result > 0 and report.baseline_result > 0
    assert spark.table(f"{plan.__name__}_report").collect() == [report]


def test_regime_report_contains_cluster_sizes_and_centroids(spark, odd_dir):
    bars_by_regime = (
        queries.market_regime_clusters(spark, odd_dir).toPandas().groupby("regime")
    )
    report = (
        spark.table("market_regime_clusters_report").toPandas().sort_values("regime")
    )
    assert list(report.bars) == list(bars_by_regime.size())
    np.testing.assert_allclose(
        report[list(FEATURES)], bars_by_regime[list(FEATURES)].mean()
    )


def test_regimes_have_low_within_cluster_variance(store):
    regimes = find_regimes(current_bars(store.logs([VOLUME, PRICE])))
    bars = regimes.bars.toPandas()
    scaled_features = bars[list(FEATURES)] / bars[list(FEATURES)].std()
    centroids = scaled_features.groupby(bars.regime).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == bars.regime).mean() >= 0.95
    turnover_quartiles = pd.qcut(
        bars.log_turnover.rank(method="first"), 4, labels=False
    )
    assert compute_inertia(bars.regime) <= compute_inertia(turnover_quartiles)
    assert regimes.sizes == bars.regime.value_counts().to_dict()
    assert regimes.centres[0] == pytest.approx(
        tuple(bars[bars.regime == 0][list(FEATURES)].mean())
    )


@pytest.mark.parametrize(("distinct", "expected"), [(1, 1), (2, 2), (120, 4)])
def test_find_regimes_handles_constant_turnover_and_range(spark, distinct, expected):
    rows = [("A", minute_ms(n), 1 + n % distinct, 3, 7, 0) for n in range(120)]
    regimes = find_regimes(create_df(spark, WIDE_BAR_SCHEMA, rows))
    assert len(regimes.sizes) == expected and sum(regimes.sizes.values()) == 120


def test_find_regimes_handles_extreme_range_to_price_ratio(spark):
    bars = create_df(
        spark, WIDE_BAR_SCHEMA, [("A", 0, 1, 1, 1, 0), ("B", 0, 1, 1, 1e-300, 1e300)]
    )
    assert collect_sorted_rows(find_regimes(bars).bars, "log_range") == [
        (0,),
        (pytest.approx(1390.7614),),
    ]
