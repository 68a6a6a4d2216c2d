SELECT symbol, trade_id, trade_time_ms, price, quantity,
    if(trade_id IS NULL, 1, count(*) OVER trade) AS copies
FROM archive_trades
WINDOW trade AS (PARTITION BY symbol, trade_id)
QUALIFY trade_id IS NULL OR row_number() OVER (trade ORDER BY trade_time, price, quantity) = 1
