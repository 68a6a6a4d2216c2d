SELECT symbol, minute_ms AS timestamp_ms,
    count(*) FILTER (NOT too_late) AS trade_count,
    sum(if(too_late, 0, quantity)) AS total_trade_volume,
    count(*) FILTER (too_late) AS dropped_count,
    sum(if(too_late, quantity, 0)) AS dropped_volume
FROM delivered_trades
GROUP BY ALL
