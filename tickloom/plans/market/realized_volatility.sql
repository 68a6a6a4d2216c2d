SELECT symbol, timestamp_ms // 3600000 * 3600000 AS hour_ms, count(*) AS return_count,
    sqrt(sum(change * change)) AS realized_volatility, max(abs(change)) AS max_abs_return
FROM minute_returns
GROUP BY ALL
