SELECT p.symbol, p.timestamp_ms, p.value AS price,
    avg(p.value) OVER (history RANGE 299999 PRECEDING) AS avg_5m,
    avg(p.value) OVER (history RANGE 1799999 PRECEDING) AS avg_30m,
    p.value - q.value AS momentum_5m
FROM prices p
LEFT JOIN prices q ON q.symbol = p.symbol AND q.timestamp_ms = p.timestamp_ms - 300000
WINDOW history AS (PARTITION BY p.symbol ORDER BY p.timestamp_ms)
