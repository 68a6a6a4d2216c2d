WITH bars AS (
    SELECT symbol, timestamp_ms, list(DISTINCT metric) AS logs
    FROM revisions
    WHERE symbol IS NOT NULL
    GROUP BY ALL
),
ends AS (
    SELECT metric, max(timestamp_ms) AS newest_ms FROM revisions GROUP BY metric
)
SELECT symbol, timestamp_ms, 'volume' IN logs AS in_volume, 'price' IN logs AS in_price,
    'volatility' IN logs AS in_volatility, 'vwap' IN logs AS in_vwap,
    if(EXISTS (FROM ends WHERE metric NOT IN logs AND newest_ms > timestamp_ms), 'lost', 'lagging')
        AS cause
FROM bars
WHERE len(logs) < 4
