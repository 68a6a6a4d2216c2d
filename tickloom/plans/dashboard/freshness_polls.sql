WITH polls AS (
    SELECT request_id, requested_ms, last_seen_ms,
        if(metric IN ('price', 'volatility', 'vwap'), metric, 'volume') AS served_metric
    FROM dashboard_requests
    WHERE route = 'latest'
),
progress AS (
    SELECT DISTINCT metric, written_ms,
        max(timestamp_ms) OVER (PARTITION BY metric ORDER BY written_ms) AS latest_ms
    FROM revisions
)
SELECT request_id, served_metric, latest_ms,
    latest_ms IS NOT NULL AND (last_seen_ms IS NULL OR last_seen_ms < latest_ms) AS should_reload
FROM polls
ASOF LEFT JOIN progress ON served_metric = metric AND requested_ms >= written_ms
