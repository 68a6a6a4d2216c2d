SELECT symbol, minute_ms AS timestamp_ms, count(*) AS trade_count,
    sum(quantity) AS total_trade_volume, avg(quantity) AS avg_trade_size, 'trade_volume' AS metric
FROM subscribed_trades
GROUP BY ALL
