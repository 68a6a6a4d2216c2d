SELECT symbol, minute_ms AS timestamp_ms, count(*) AS trade_count,
    sum(quantity) AS total_trade_volume, avg(price) AS rolling_avg_price,
    max(price) - min(price) AS price_range,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM delivered_trades
WHERE NOT too_late AND minute_ms + 60000 <= (SELECT max(trade_time_ms) - 300000 FROM message_trades)
GROUP BY ALL
