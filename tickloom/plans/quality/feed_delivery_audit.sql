WITH sent AS (
    SELECT symbol, trade_id, min(trade_time_ms) // 3600000 * 3600000 AS hour_ms
    FROM feed_trades
    WHERE trade_id IS NOT NULL AND symbol IN (FROM tracked_symbols)
    GROUP BY ALL
)
SELECT symbol, hour_ms, count(*) AS feed_trades, count(topic) AS delivered,
    count(*) - count(topic) AS missing
FROM sent
LEFT JOIN first_sightings USING (symbol, trade_id)
GROUP BY ALL
