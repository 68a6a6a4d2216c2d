SELECT symbol, minute_ms AS timestamp_ms, avg(price) AS rolling_avg_price,
    max(price) - min(price) AS price_momentum, 'price_trends' AS metric
FROM subscribed_trades
GROUP BY ALL
