SELECT DISTINCT symbol FROM trade_volume_log WHERE symbol IS NOT NULL
