-- concat_ws leaves out the members whose value is null.
SELECT 'trades_' || lower(symbol) AS topic,
    '{' || concat_ws(
        ',',
        '"tradeTime":' || trade_time_ms,
        '"symbol":' || to_json(symbol),
        '"price":' || to_json(price),
        '"quantity":' || to_json(quantity),
        '"isBuyerMaker":' || is_buyer_maker,
        '"maker":' || maker,
        '"tradeId":' || trade_id
    ) || '}' AS message
FROM trade_feed
WHERE symbol IN (FROM tracked_symbols)
