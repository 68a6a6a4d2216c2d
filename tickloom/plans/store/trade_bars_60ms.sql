SELECT symbol, trade_time_ms // 60 * 60 AS timestamp_ms, count(*) AS trade_count,
    sum(quantity) AS total_trade_volume, avg(quantity) AS avg_trade_size,
    avg(price) AS rolling_avg_price, max(price) - min(price) AS price_momentum,
    stddev_samp(price) AS price_volatility, max(price) - min(price) AS price_range,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM archive_trades
GROUP BY ALL
