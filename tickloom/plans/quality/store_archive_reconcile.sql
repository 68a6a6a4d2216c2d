WITH in_store AS (
    SELECT symbol, timestamp_ms, trade_count AS stored_count
    FROM current_bars
    WHERE trade_count IS NOT NULL
),
in_archive AS (
    SELECT symbol, minute_ms AS timestamp_ms, count(*) AS trades FROM archive_trades GROUP BY ALL
)
SELECT symbol, timestamp_ms, stored_count, coalesce(trades, 0) AS archive_count,
    CASE
        WHEN stored_count IS NULL THEN 'missing'
        WHEN trades IS NULL THEN 'unexpected'
        WHEN stored_count = trades THEN 'equal'
        WHEN stored_count < trades THEN 'short'
        ELSE 'over'
    END AS status
FROM in_store
FULL JOIN in_archive USING (symbol, timestamp_ms)
WHERE timestamp_ms // 60000 >= (SELECT min(timestamp_ms) // 60000 FROM in_store)
    AND timestamp_ms // 60000 >= (SELECT min(timestamp_ms) // 60000 FROM in_archive)
    AND timestamp_ms // 60000 <= (SELECT max(timestamp_ms) // 60000 FROM in_store)
    AND timestamp_ms // 60000 <= (SELECT max(timestamp_ms) // 60000 FROM in_archive)
