-- Only subscribed topics are read, so only their trades move the cutoff.
WITH trades AS (
    SELECT *, max(trade_time_ms) OVER earlier - 300000 AS cutoff_ms
    FROM subscribed_trades
    WINDOW earlier AS (ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT symbol, minute_ms AS timestamp_ms, count(*) AS trade_count,
    sum(quantity) AS total_trade_volume, avg(price) AS rolling_avg_price,
    stddev_samp(price) AS price_volatility,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM trades
WHERE cutoff_ms IS NULL OR minute_ms + 60000 > cutoff_ms
GROUP BY ALL
