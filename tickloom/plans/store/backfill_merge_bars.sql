WITH bars AS (
    SELECT symbol, minute_ms AS timestamp_ms, sum(quantity) AS volume, avg(t.price) AS price,
        stddev_samp(t.price) AS volatility,
        sum(t.price * quantity) / nullif(sum(quantity), 0) AS vwap
    FROM archive_trades t
    GROUP BY ALL
),
recomputed AS (
    FROM bars UNPIVOT INCLUDE NULLS (value FOR metric IN (volume, price, volatility, vwap))
)
SELECT metric, symbol, timestamp_ms,
    if(r.metric IS NULL, c.value, r.value) AS metric_value, c.value AS previous_value,
    CASE WHEN r.metric IS NULL THEN 'kept' WHEN c.metric IS NULL THEN 'inserted' ELSE 'replaced' END
        AS outcome
FROM current_values c
FULL JOIN recomputed r USING (metric, symbol, timestamp_ms)
