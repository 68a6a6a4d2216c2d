SELECT symbol, minute_ms AS timestamp_ms, count(*) AS trade_count,
    sum(quantity) AS total_trade_volume, avg(price) AS rolling_avg_price,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM (FROM first_sightings UNION ALL FROM message_trades WHERE trade_id IS NULL)
GROUP BY ALL
