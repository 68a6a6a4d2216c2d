SELECT DISTINCT topic, partition_no, offset_no, reason,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM inspected_messages
WHERE reason IS NOT NULL
