SELECT DISTINCT symbol, minute_ms AS timestamp_ms, count(*) OVER today AS running_trades,
    sum(quantity) OVER today AS running_volume,
    sum(price * quantity) OVER today / nullif(running_volume, 0) AS running_vwap
FROM archive_trades
WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY minute_ms)
