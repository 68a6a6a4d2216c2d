WITH bars AS (
    SELECT symbol, minute_ms, avg(price) AS price, sum(quantity) AS volume,
        max(minute_ms) OVER () AS as_of_ms
    FROM feed_trades
    WHERE symbol IN (FROM tracked_symbols)
    GROUP BY symbol, minute_ms
),
look_backs AS (
    SELECT interval_name, symbol,
        list(price ORDER BY minute_ms) AS price, list(volume ORDER BY minute_ms) AS volume
    FROM bars
    JOIN intervals ON minute_ms >= as_of_ms - 2 * width_ms AND interval_name <> '1m'
    GROUP BY ALL
)
SELECT interval_name, symbol,
    (price[-1] - price[1]) / nullif(price[1], 0) * 100 AS price_change,
    (volume[-1] - volume[1]) / nullif(volume[1], 0) * 100 AS volume_change
FROM look_backs
