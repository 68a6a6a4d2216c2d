SELECT route, requested_ms // 3600000 * 3600000 AS hour_ms, count(*) AS requests,
    count(*) FILTER (
        route IN ('data', 'latest')
        AND (metric IN ('volume', 'price', 'volatility', 'vwap')) IS NOT TRUE
    ) AS unknown_metrics,
    count(*) FILTER (
        route IN ('data', 'changes')
        AND (interval_name IN (SELECT interval_name FROM intervals)) IS NOT TRUE
    ) AS unknown_intervals,
    count(*) FILTER (
        route = 'data' AND (symbol IN (SELECT symbol FROM trade_volume_log)) IS NOT TRUE
    ) AS unknown_symbols
FROM dashboard_requests
GROUP BY route, hour_ms
