SELECT symbol, minute_ms - 60000 * minutes_back AS window_start_ms, count(*) AS trade_count,
    avg(price) AS rolling_avg_price, max(price) - min(price) AS price_momentum,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM message_trades)
GROUP BY ALL
