WITH instants AS (
    SELECT DISTINCT topic, epoch_us(broker_time) // 1000 AS resumed_ms FROM trade_messages
)
SELECT topic, lag(resumed_ms) OVER (PARTITION BY topic ORDER BY resumed_ms) AS last_ms,
    resumed_ms, resumed_ms - last_ms AS stall_ms
FROM instants
QUALIFY stall_ms > 300000
