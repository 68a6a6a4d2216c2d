WITH labels(metric, label) AS (
    VALUES ('volume', 'Trade Volume'), ('price', 'Price'), ('volatility', 'Volatility'),
        ('vwap', 'VWAP')
),
buckets AS (
    SELECT symbol, metric, interval_name, timestamp_ms // width_ms * width_ms AS bucket_ms,
        avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
    FROM current_values
    JOIN intervals ON interval_name <> '15m'
    WHERE symbol = (SELECT min(symbol) FROM trade_volume_log)
    GROUP BY symbol, metric, interval_name, bucket_ms
    QUALIFY rank() OVER (PARTITION BY metric, interval_name ORDER BY bucket_ms DESC) <= 100
)
SELECT metric, interval_name,
    rank() OVER (PARTITION BY metric, interval_name ORDER BY bucket_ms)::INTEGER AS point_no,
    symbol || ' - ' || label || ' (' || interval_name || ')' AS title,
    strftime(make_timestamp(bucket_ms * 1000), '%Y-%m-%d %H:%M:%S') AS time_label,
    avg_value, max_value, min_value
FROM buckets
JOIN labels USING (metric)
