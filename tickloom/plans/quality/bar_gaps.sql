WITH covered AS (
    SELECT DISTINCT symbol, timestamp_ms // 60000 AS minute_no,
        max(timestamp_ms) OVER () // 60000 AS last_minute
    FROM trade_volume_log
),
neighbours AS (
    SELECT *, lead(minute_no) OVER (PARTITION BY symbol ORDER BY minute_no) AS next_minute
    FROM covered
    WHERE symbol IS NOT NULL
)
SELECT symbol, (minute_no + 1) * 60000 AS gap_start_ms,
    coalesce(next_minute - 1, last_minute) - minute_no AS missing_minutes,
    next_minute IS NULL AS still_open
FROM neighbours
WHERE missing_minutes >= 5
