"""Plans for the chart page, the change board and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.catalog import BAR_KEY, INTERVALS, PRICE, VOLUME, VWAP
from tickloom.dashboard import Dashboard
from tickloom.operators import changes, series
from tickloom.operators.bars import trade_bars
from tickloom.operators.messages import decode_trades, filter_subscribed
from tickloom.operators.requests import (
    answer_change_requests,
    answer_polls,
    count_invalid_requests,
)
from tickloom.operators.series_history import answer_series_requests
from tickloom.sources.dataset import Dataset


def _dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard(Dataset(spark, data_dir).store)


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols that can be charted."""
    return series.listed_symbols(Dataset(spark, data_dir).store.log(VOLUME))


def latest_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored bar timestamp for each metric."""
    return _dashboard(spark, data_dir).all_latest()


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 buckets of current bars per symbol, metric and chart interval."""
    return _dashboard(spark, data_dir).all_series()


def metric_series_all_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 buckets of each series, averaged over all stored revisions."""
    return _dashboard(spark, data_dir).all_series(all_revisions=True)


def chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points, titles and labels of every chart for the first listed symbol."""
    dashboard = _dashboard(spark, data_dir)
    first_symbol = dashboard.store.log(VOLUME).agg(F.min("symbol")).first()[0]
    return series.chart_points(dashboard.series_of(first_symbol)).drop("symbol")


def chosen_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points, titles, labels and last-updated time of every requested chart."""
    data_requests = (
        Dataset(spark, data_dir).requests.read().filter(col("route") == "data")
    )
    return _dashboard(spark, data_dir).charts(data_requests)


def messages_to_vwap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each symbol's latest 100 hourly VWAP points from raw messages on subscribed topics."""
    dataset = Dataset(spark, data_dir)
    trades = decode_trades(
        filter_subscribed(dataset.topics.read(), dataset.symbols.read())
    )
    vwap_values = trade_bars(trades, measures=[VWAP.value]).select(
        lit(VWAP.name).alias("metric"), *BAR_KEY, col(VWAP.value).alias("value")
    )
    points = series.newest_points(series.rebucket(vwap_values, ["1h"]))
    return points.select("symbol", "bucket_ms", "point_no", *series.BUCKET_VALUES)


def symbol_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and volume changes per symbol and interval, as of the latest bar."""
    return _dashboard(spark, data_dir).all_changes(list(INTERVALS))


def symbol_changes_all_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes between each symbol's first and last stored rows, including superseded ones."""
    return _dashboard(spark, data_dir).all_changes(list(INTERVALS), all_revisions=True)


def change_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols ordered by price change, with formatted percentages and directions."""
    return changes.change_board(_dashboard(spark, data_dir).all_changes())


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol among gainers and losers, by price and by volume."""
    return changes.rank_movers(_dashboard(spark, data_dir).all_changes())


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the ranked 30-minute change board at each hour boundary."""
    store = Dataset(spark, data_dir).store
    return changes.change_history(store.revisions(PRICE), store.revisions(VOLUME))


def freshness_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar as of each freshness poll, and whether the client should reload."""
    dataset = Dataset(spark, data_dir)
    return answer_polls(dataset.requests.read(), dataset.store.revisions())


def series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each series request from the state of the store as of the request time."""
    dataset = Dataset(spark, data_dir)
    return answer_series_requests(dataset.requests.read(), dataset.store.revisions())


def change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board size, gainers, losers and top gainer for each changes request."""
    dataset = Dataset(spark, data_dir)
    return answer_change_requests(
        dataset.requests.read(), dataset.store.revisions(PRICE)
    )


def request_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with an unknown metric, interval or symbol, per route and hour."""
    dataset = Dataset(spark, data_dir)
    return count_invalid_requests(
        dataset.requests.read(), series.listed_symbols(dataset.store.log(VOLUME))
    )
