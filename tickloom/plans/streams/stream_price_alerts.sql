WITH bars AS (
    SELECT symbol, minute_ms, avg(price) AS price FROM message_trades GROUP BY ALL
),
moves AS (
    SELECT bar.symbol, bar.minute_ms AS timestamp_ms, base.minute_ms AS base_ms,
        (bar.price - base.price) / nullif(base.price, 0) * 100 AS price_change
    FROM bars bar
    JOIN bars base ON base.symbol = bar.symbol
        AND base.minute_ms BETWEEN bar.minute_ms - 600000 AND bar.minute_ms - 60000
    QUALIFY base.minute_ms = min(base.minute_ms) OVER (PARTITION BY bar.symbol, bar.minute_ms)
)
SELECT *, if(price_change > 0, 'up', 'down') AS direction
FROM moves
WHERE abs(round(price_change, 6)) >= 1
