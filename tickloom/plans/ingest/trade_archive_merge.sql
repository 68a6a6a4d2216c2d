SELECT symbol, trade_id, trade_time_ms, price, quantity, 'archive' AS origin
FROM archive_trades
UNION ALL
SELECT symbol, trade_id, trade_time_ms, price, quantity, 'messages'
FROM first_sightings
ANTI JOIN archive_trades USING (symbol, trade_id)
