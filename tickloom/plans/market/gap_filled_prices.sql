WITH carried AS (
    SELECT symbol, value, timestamp_ms AS bar_ms,
        (timestamp_ms // 60000 + unnest(range(31))) * 60000 AS minute_ms
    FROM prices
    WHERE value IS NOT NULL
)
SELECT symbol, minute_ms AS timestamp_ms, arg_max(value, bar_ms) AS price,
    ((minute_ms - max(bar_ms)) // 60000)::INTEGER AS age_minutes
FROM carried
WHERE minute_ms BETWEEN bar_ms AND (SELECT max(timestamp_ms) FROM price_trends_log)
GROUP BY symbol, minute_ms
