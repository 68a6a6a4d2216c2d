SELECT topic, partition_no, offset_no, symbol, trade_id, trade_time_ms, price, quantity,
    is_buyer_maker, maker
FROM message_trades
