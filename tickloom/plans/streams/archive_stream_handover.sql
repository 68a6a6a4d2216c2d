WITH counted AS (
    SELECT symbol, minute_ms, price, quantity FROM archive_trades
    UNION ALL
    SELECT symbol, minute_ms, price, quantity
    FROM subscribed_trades
    ANTI JOIN archive_trades USING (symbol, trade_id)
)
SELECT symbol, minute_ms AS timestamp_ms, count(*) AS trade_count,
    sum(quantity) AS total_trade_volume, avg(price) AS rolling_avg_price,
    max(price) - min(price) AS price_range, stddev_samp(price) AS price_volatility,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM counted
GROUP BY ALL
