WITH benchmarks AS (
    SELECT symbol, minute_ms, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
    FROM archive_trades
    GROUP BY ALL
    HAVING vwap > 0
),
scored AS (
    SELECT t.symbol, t.minute_ms // 3600000 * 3600000 AS hour_ms,
        if(t.minute_ms - b.minute_ms <= 300000, (price - vwap) / vwap * 10000, NULL)
            * CASE WHEN is_buyer_maker THEN -1 WHEN NOT is_buyer_maker THEN 1 END AS slippage
    FROM archive_trades t
    ASOF LEFT JOIN benchmarks b ON t.symbol = b.symbol AND t.minute_ms > b.minute_ms
)
SELECT symbol, hour_ms, count(*) AS trade_count, count(slippage) AS scored_trades,
    avg(slippage) AS avg_slippage_bps, max(slippage) AS max_slippage_bps
FROM scored
GROUP BY ALL
