SELECT metric, interval_name, symbol, timestamp_ms // width_ms * width_ms AS bucket_ms,
    count(*) AS bars, avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
FROM current_values
JOIN intervals ON interval_name IN ('5m', '30m', '1h')
GROUP BY ALL
