SELECT topic, symbol, count(*) AS trades,
    min(trade_time_ms) AS first_trade_ms, max(trade_time_ms) AS last_trade_ms,
    topic IN (FROM subscribed_topics) AS subscribed
FROM message_trades
WHERE topic <> 'trades_' || lower(symbol)
GROUP BY topic, symbol
