SELECT symbol, trade_time_ms AS last_time_ms, trade_id AS last_trade_id, price AS last_price,
    count(*) OVER (PARTITION BY symbol) AS trade_count,
    sum(quantity) OVER (PARTITION BY symbol) AS total_trade_volume
FROM message_trades
QUALIFY trade_count = row_number() OVER (
    PARTITION BY symbol
    ORDER BY trade_time_ms, trade_id NULLS FIRST,
        delivery_no, broker_time, topic, partition_no, offset_no
)
