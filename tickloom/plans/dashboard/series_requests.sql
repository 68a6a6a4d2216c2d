WITH asked AS (
    SELECT request_id, requested_ms, symbol, coalesce(width_ms, 60000) AS width_ms,
        if(metric IN ('price', 'volatility', 'vwap'), metric, 'volume') AS metric
    FROM dashboard_requests
    LEFT JOIN intervals USING (interval_name)
    WHERE route = 'data'
)
SELECT request_id, timestamp_ms // width_ms * width_ms AS bucket_ms,
    avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
FROM asked
JOIN revisions USING (metric, symbol)
WHERE written_ms <= requested_ms
GROUP BY request_id, bucket_ms
QUALIFY rank() OVER (PARTITION BY request_id ORDER BY bucket_ms DESC) <= 100
