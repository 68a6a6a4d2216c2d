SELECT DISTINCT delivery_no, symbol, minute_ms AS timestamp_ms,
    count(*) OVER so_far AS trade_count,
    sum(quantity) OVER so_far AS total_trade_volume,
    avg(price) OVER so_far AS rolling_avg_price,
    sum(price * quantity) OVER so_far / nullif(sum(quantity) OVER so_far, 0) AS vwap
FROM delivered_trades
WHERE NOT too_late
WINDOW so_far AS (PARTITION BY symbol, minute_ms ORDER BY delivery_no)
