SELECT coalesce(f.symbol, t.symbol) AS symbol,
    CASE WHEN t.symbol IS NULL THEN 'untracked'
        WHEN f.symbol IS NULL THEN 'silent' ELSE 'active' END
        AS status,
    count(f.symbol) AS feed_rows,
    max(trade_time_ms) FILTER (trade_time_ms BETWEEN 0 AND 253402300799999) AS last_trade_ms
FROM trade_feed f
FULL JOIN tracked_symbols t ON f.symbol = t.symbol
GROUP BY f.symbol, t.symbol
