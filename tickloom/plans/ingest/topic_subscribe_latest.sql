SELECT topic, partition_no, count(*) AS messages,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes
FROM trade_messages
WHERE topic IN (FROM subscribed_topics)
    AND delivery_no > (SELECT min(delivery_no) FROM trade_messages)
GROUP BY ALL
