SELECT interval_name, symbol, trade_time_ms // width_ms * width_ms AS bucket_ms,
    first(price ORDER BY trade_time, trade_id NULLS FIRST, price) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id NULLS FIRST, price) AS close_price,
    count(*) AS trade_count, sum(quantity) AS total_trade_volume
FROM archive_trades
JOIN intervals ON interval_name <> '15m'
GROUP BY ALL
