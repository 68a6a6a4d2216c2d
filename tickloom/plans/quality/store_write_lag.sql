WITH bars AS (
    SELECT metric, timestamp_ms, min(written_ms) - timestamp_ms AS appear_ms,
        max(written_ms) - (timestamp_ms + 60000) AS settle_ms
    FROM revisions
    WHERE symbol IS NOT NULL
    GROUP BY metric, symbol, timestamp_ms
)
SELECT metric, timestamp_ms // 3600000 * 3600000 AS hour_ms, count(*) AS bars,
    avg(appear_ms) AS avg_appear_ms, max(appear_ms) AS max_appear_ms,
    avg(settle_ms) AS avg_settle_ms, max(settle_ms) AS max_settle_ms
FROM bars
GROUP BY ALL
