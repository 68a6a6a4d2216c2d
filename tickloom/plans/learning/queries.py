"""Query plans that fit a model and return per-bar predictions.

Each plan writes a model report as a small Parquet table and registers it as the temporary view
``<plan>_report``. The report goes to ``report_path`` if given, otherwise to a shared scratch
directory that is deleted when the application exits.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import PRICE, VOLUME
from tickloom.models.direction import backtest_direction
from tickloom.models.regimes import find_regimes
from tickloom.models.volume import backtest_volume
from tickloom.operators.revisions import current_bars
from tickloom.session import scratch_folder
from tickloom.sources.dataset import Dataset
from tickloom.sources.table import create_table

log = logging.getLogger(__name__)


def price_direction_forecast(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Train on earlier days and predict the probability of a rise after each last-day bar."""
    backtest = backtest_direction(Dataset(spark, data_dir).store.revisions(PRICE))
    _store_report(backtest.report(), "price_direction_forecast", report_path)
    return backtest.predictions


def volume_forecast(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Train on earlier days and forecast the volume of each bar on the last day."""
    backtest = backtest_volume(Dataset(spark, data_dir).store.revisions(VOLUME))
    _store_report(backtest.report(), "volume_forecast", report_path)
    return backtest.predictions


def market_regime_clusters(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Cluster minute bars into four regimes by activity, turnover and price range."""
    regimes = find_regimes(
        current_bars(Dataset(spark, data_dir).store.logs([VOLUME, PRICE]))
    )
    _store_report(regimes.report(), "market_regime_clusters", report_path)
    return regimes.bars


def _store_report(report: DataFrame, plan_name: str, path: str | None) -> None:
    table = create_table(
        report, path or f"{scratch_folder(report.sparkSession, plan_name)}/report"
    )
    table.read().createOrReplaceTempView(f"{plan_name}_report")
    log.info("the report of %s is in %s", plan_name, table.path)
