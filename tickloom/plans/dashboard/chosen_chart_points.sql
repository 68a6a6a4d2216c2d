WITH labels(metric, label) AS (
    VALUES ('volume', 'Trade Volume'), ('price', 'Price'), ('volatility', 'Volatility'),
        ('vwap', 'VWAP')
),
choices AS (
    SELECT DISTINCT symbol, metric, interval_name
    FROM dashboard_requests
    WHERE route = 'data' AND interval_name <> '15m'
),
buckets AS (
    SELECT symbol, metric, interval_name, timestamp_ms // width_ms * width_ms AS bucket_ms,
        avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
    FROM choices
    JOIN intervals USING (interval_name)
    JOIN current_values USING (symbol, metric)
    GROUP BY symbol, metric, interval_name, bucket_ms
    QUALIFY rank() OVER (PARTITION BY symbol, metric, interval_name ORDER BY bucket_ms DESC) <= 100
)
SELECT symbol, metric, interval_name,
    rank() OVER (PARTITION BY symbol, metric, interval_name ORDER BY bucket_ms)::INTEGER
        AS point_no,
    symbol || ' - ' || label || ' (' || interval_name || ')' AS title,
    strftime(make_timestamp(bucket_ms * 1000), '%Y-%m-%d %H:%M:%S') AS time_label,
    avg_value, max_value, min_value,
    strftime(make_timestamp(newest_ms * 1000), '%Y-%m-%d %H:%M:%S') AS last_updated
FROM buckets
JOIN labels USING (metric)
JOIN (SELECT metric, max(timestamp_ms) AS newest_ms FROM revisions GROUP BY metric) USING (metric)
