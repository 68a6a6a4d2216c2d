SELECT symbol, trade_time_ms // 300000 * 300000 AS bucket_ms,
    sum(if(NOT is_buyer_maker, quantity, 0)) AS buy_volume,
    sum(if(is_buyer_maker, quantity, 0)) AS sell_volume,
    sum(if(is_buyer_maker IS NULL, quantity, 0)) AS unknown_volume,
    buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share,
    sum(price * quantity) FILTER (NOT is_buyer_maker) / nullif(buy_volume, 0) AS buy_vwap,
    sum(price * quantity) FILTER (is_buyer_maker) / nullif(sell_volume, 0) AS sell_vwap
FROM archive_trades
GROUP BY symbol, bucket_ms
