WITH delays AS (
    SELECT topic, list_sort(list(epoch_us(broker_time) // 1000 - trade_time_ms)) AS sorted
    FROM message_trades
    GROUP BY topic
)
SELECT topic, len(sorted) AS trades, sorted[1] AS min_delay_ms,
    sorted[(trades * 50 + 99) // 100] AS median_delay_ms,
    sorted[(trades * 99 + 99) // 100] AS p99_delay_ms,
    sorted[-1] AS max_delay_ms,
    len([delay FOR delay IN sorted IF delay > 300000]) AS over_limit
FROM delays
