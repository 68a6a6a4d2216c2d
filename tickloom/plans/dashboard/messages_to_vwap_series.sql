WITH bars AS (
    SELECT symbol, minute_ms, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
    FROM subscribed_trades
    GROUP BY ALL
),
buckets AS (
    SELECT symbol, minute_ms // 3600000 * 3600000 AS bucket_ms,
        avg(vwap) AS avg_value, max(vwap) AS max_value, min(vwap) AS min_value
    FROM bars
    GROUP BY symbol, bucket_ms
    QUALIFY rank() OVER (PARTITION BY symbol ORDER BY bucket_ms DESC) <= 100
)
SELECT symbol, bucket_ms, rank() OVER (PARTITION BY symbol ORDER BY bucket_ms)::INTEGER AS point_no,
    avg_value, max_value, min_value
FROM buckets
