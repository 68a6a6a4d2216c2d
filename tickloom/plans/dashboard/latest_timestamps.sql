SELECT 'volume' AS metric, max(timestamp_ms) AS timestamp_ms FROM trade_volume_log
UNION ALL SELECT 'price', max(timestamp_ms) FROM price_trends_log
UNION ALL SELECT 'volatility', max(timestamp_ms) FROM volatility_log
UNION ALL SELECT 'vwap', max(timestamp_ms) FROM vwap_log
