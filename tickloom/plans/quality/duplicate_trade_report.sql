SELECT symbol, trade_id, count(*) AS copies,
    count(DISTINCT (topic, partition_no, offset_no)) AS messages,
    count(DISTINCT (trade_time_ms, price, quantity)) AS versions,
    epoch_us(max(broker_time)) // 1000 - epoch_us(min(broker_time)) // 1000 AS spread_ms
FROM message_trades
WHERE trade_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
