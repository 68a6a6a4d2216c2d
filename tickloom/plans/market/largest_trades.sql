SELECT symbol, trade_date,
    row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY price * quantity DESC, trade_time, trade_id NULLS LAST, price, quantity
    )::INTEGER AS place,
    trade_id, trade_time_ms, price, quantity, price * quantity AS turnover,
    quantity / nullif(sum(quantity) OVER (PARTITION BY symbol, minute_ms), 0) AS minute_share
FROM archive_trades
QUALIFY place <= 10
