WITH buckets AS (
    SELECT symbol, metric, interval_name, timestamp_ms // width_ms * width_ms AS bucket_ms,
        avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
    FROM current_values
    JOIN intervals ON interval_name <> '15m'
    GROUP BY symbol, metric, interval_name, bucket_ms
    QUALIFY rank() OVER (PARTITION BY symbol, metric, interval_name ORDER BY bucket_ms DESC) <= 100
)
SELECT symbol, metric, interval_name, bucket_ms,
    rank() OVER (PARTITION BY symbol, metric, interval_name ORDER BY bucket_ms)::INTEGER
        AS point_no,
    avg_value, max_value, min_value
FROM buckets
