WITH asked AS (
    SELECT request_id, requested_ms, coalesce(i.interval_name, '1m') AS served_interval,
        requested_ms - 2 * coalesce(width_ms, 60000) AS from_ms
    FROM dashboard_requests r
    LEFT JOIN intervals i ON i.interval_name = r.interval_name
    WHERE route = 'changes'
),
moves AS (
    SELECT request_id, symbol, list(value ORDER BY timestamp_ms) AS path,
        (path[-1] - path[1]) / nullif(path[1], 0) * 100 AS change
    FROM asked
    JOIN prices ON timestamp_ms BETWEEN from_ms AND requested_ms
    GROUP BY request_id, symbol
)
SELECT request_id, served_interval, count(symbol) AS symbols,
    count(*) FILTER (change >= 0) AS gainers, count(*) FILTER (change < 0) AS losers,
    first(symbol ORDER BY change DESC, symbol) FILTER (change IS NOT NULL) AS top_symbol,
    max(change) AS top_change
FROM asked
LEFT JOIN moves USING (request_id)
GROUP BY ALL
