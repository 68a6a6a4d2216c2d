"""Query plans for statistics on archived trades and indicators on stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import PRICE, VOLUME, Metric
from tickloom.operators import correlation, indicators, market
from tickloom.operators.clipping import clipped_bars
from tickloom.operators.revisions import current_values, newest_bar_ms
from tickloom.operators.series import listed_symbols
from tickloom.operators.sketches import trade_size_quantiles
from tickloom.operators.smoothing import exponential_averages
from tickloom.operators.trades import archive_trades, filter_tracked
from tickloom.sources.dataset import Dataset


def _load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_trades(Dataset(spark, data_dir).archive.read())


def _load_bars(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    return current_values(Dataset(spark, data_dir).store.revisions(metric))


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.minute_returns(_load_bars(spark, data_dir, PRICE))


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into OHLC candles for each chart interval."""
    return market.candles(_load_trades(spark, data_dir))


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker buy and sell pressure per symbol and five-minute window."""
    return market.taker_flow(_load_trades(spark, data_dir))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics and market rankings for tracked symbols."""
    symbols = Dataset(spark, data_dir).symbols.read()
    return market.daily_summary(filter_tracked(_load_trades(spark, data_dir), symbols))


def running_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative VWAP since midnight per symbol and minute."""
    return market.running_daily_vwap(_load_trades(spark, data_dir))


def trade_vwap_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker slippage against the last completed minute's VWAP, per symbol and hour."""
    return market.vwap_slippage(_load_trades(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per symbol and day."""
    return market.largest_trades(_load_trades(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per symbol and day to show skew that the mean hides."""
    return trade_size_quantiles(_load_trades(spark, data_dir))


def outlier_clipped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute bars, iteratively removing outlier trades until none remain."""
    return clipped_bars(_load_trades(spark, data_dir))


def rolling_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 5- and 30-minute moving averages and signed momentum to stored minute prices."""
    return indicators.rolling_trends(_load_bars(spark, data_dir, PRICE))


def gap_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular one-minute price series, forward-filling gaps of up to 30 minutes."""
    latest_bar_ms = newest_bar_ms(Dataset(spark, data_dir).store.log(PRICE))
    return indicators.fill_gaps(_load_bars(spark, data_dir, PRICE), latest_bar_ms)


def ema_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fast and slow exponential moving averages to stored minute prices."""
    return exponential_averages(_load_bars(spark, data_dir, PRICE))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minute bars with at least five times the mean volume of the preceding hour."""
    return indicators.volume_spikes(_load_bars(spark, data_dir, VOLUME))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility from minute returns, comparable across price levels."""
    return indicators.realized_volatility(_load_returns(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of minute returns for symbols that trade at the same time."""
    return correlation.return_correlations(_load_returns(spark, data_dir))


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    symbols = listed_symbols(Dataset(spark, data_dir).store.log(PRICE))
    correlations = correlation.return_correlations(
        _load_returns(spark, data_dir), min_minutes=20
    )
    return correlation.comoving_groups(symbols, correlations)
