WITH trades AS (
    SELECT symbol, epoch_us(trade_time) AS time_us,
        (time_us - (time_us % 60000000 + 60000000) % 60000000) // 1000 AS timestamp_ms,
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(quantity), quantity, NULL) AS quantity
    FROM trade_archive
    WHERE trade_time IS NOT NULL
)
SELECT symbol, timestamp_ms, count(*) AS trade_count,
    sum(quantity) AS total_trade_volume, avg(quantity) AS avg_trade_size,
    avg(price) AS rolling_avg_price, max(price) - min(price) AS price_momentum,
    stddev_samp(price) AS price_volatility, max(price) - min(price) AS price_range,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM trades
GROUP BY ALL
