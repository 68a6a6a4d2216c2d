SELECT symbol, minute_ms AS timestamp_ms,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap, 'vwap' AS metric
FROM subscribed_trades
GROUP BY ALL
