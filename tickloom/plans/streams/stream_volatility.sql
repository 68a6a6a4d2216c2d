SELECT symbol, minute_ms AS timestamp_ms, stddev_samp(price) AS price_volatility,
    max(price) - min(price) AS price_range, 'volatility_analysis' AS metric
FROM subscribed_trades
GROUP BY ALL
