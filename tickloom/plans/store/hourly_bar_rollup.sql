WITH minutes AS (
    SELECT *, timestamp_ms // 3600000 * 3600000 AS hour_ms,
        if(rolling_avg_price IS NOT NULL AND trade_count > 0, trade_count, NULL) AS priced,
        if(vwap IS NOT NULL AND total_trade_volume > 0, total_trade_volume, NULL) AS traded
    FROM current_bars
    WHERE trade_count IS NOT NULL
),
means AS (
    SELECT symbol, hour_ms, sum(rolling_avg_price * priced) / sum(priced) AS avg_price
    FROM minutes
    GROUP BY ALL
)
SELECT symbol, hour_ms, sum(trade_count)::BIGINT AS trade_count,
    sum(total_trade_volume) AS total_trade_volume, avg_price,
    sum(vwap * traded) / sum(traded) AS vwap,
    sqrt(
        sum((priced - 1) * coalesce(price_volatility, 0) ** 2
            + priced * (rolling_avg_price - avg_price) ** 2)
        / nullif(sum(priced) - 1, 0)
    ) AS price_volatility
FROM minutes
JOIN means USING (symbol, hour_ms)
GROUP BY symbol, hour_ms, avg_price
