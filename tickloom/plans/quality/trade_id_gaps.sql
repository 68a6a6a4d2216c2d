WITH neighbours AS (
    SELECT symbol, trade_id, lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS previous
    FROM (SELECT DISTINCT symbol, trade_id FROM trade_archive)
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
)
SELECT symbol, previous + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
    try_cast(trade_id::HUGEINT - previous - 1 AS BIGINT) AS missing_trades
FROM neighbours
WHERE previous + 1 < trade_id
