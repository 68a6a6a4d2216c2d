WITH messages AS (
    SELECT DISTINCT topic, partition_no, offset_no, coalesce(octet_length(payload), 0) AS size,
        epoch_us(broker_time) // 10000000 * 10000 AS slot_ms
    FROM trade_messages
)
SELECT topic, slot_ms // 3600000 * 3600000 AS hour_ms, count(*) AS messages,
    sum(size)::BIGINT AS payload_bytes, max(size) AS max_payload_bytes,
    max(in_slot) AS peak_messages, first(slot_ms ORDER BY in_slot DESC, slot_ms) AS peak_start_ms
FROM (SELECT *, count(*) OVER (PARTITION BY topic, slot_ms) AS in_slot FROM messages)
GROUP BY ALL
