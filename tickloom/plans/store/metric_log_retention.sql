WITH placed AS (
    SELECT *, timestamp_ms // 86400000 AS day_no,
        day_no < max(timestamp_ms) OVER () // 86400000 - 1 AS is_old,
        symbol IS NOT NULL AND row_number() OVER (
            PARTITION BY metric, symbol, timestamp_ms ORDER BY batch_id DESC, record_id DESC
        ) = 1 AS is_current
    FROM revisions
)
SELECT metric, symbol, DATE '1970-01-01' + day_no::INTEGER AS bar_date,
    count(*) FILTER (is_old AND is_current) AS history_rows,
    count(*) FILTER (NOT is_old) AS log_rows,
    count(*) FILTER (is_old AND NOT is_current) AS deleted_rows,
    count(*) FILTER (is_current) AS bars,
    avg(value) FILTER (is_current) AS avg_value
FROM placed
GROUP BY ALL
