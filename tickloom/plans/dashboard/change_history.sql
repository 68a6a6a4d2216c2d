WITH hours AS (
    SELECT DISTINCT (timestamp_ms // 3600000 + unnest([0, 1])) * 3600000 AS as_of_ms FROM prices
),
moves AS (
    SELECT metric, as_of_ms, symbol, list(value ORDER BY timestamp_ms) AS path,
        (path[-1] - path[1]) / nullif(path[1], 0) * 100 AS change
    FROM hours
    JOIN current_values ON timestamp_ms BETWEEN as_of_ms - 3600000 AND as_of_ms
    GROUP BY metric, as_of_ms, symbol
)
SELECT as_of_ms, symbol, p.change AS price_change, v.change AS volume_change,
    row_number() OVER (PARTITION BY as_of_ms ORDER BY p.change DESC NULLS LAST, symbol)::INTEGER
        AS place
FROM (FROM moves WHERE metric = 'price') p
LEFT JOIN (FROM moves WHERE metric = 'volume') v USING (as_of_ms, symbol)
