WITH bars AS (
    SELECT symbol, minute_ms, sum(quantity) AS volume, avg(price) AS price,
        stddev_samp(price) AS volatility, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
    FROM subscribed_trades
    GROUP BY symbol, minute_ms
),
buckets AS (
    SELECT symbol, metric, interval_name, minute_ms // width_ms * width_ms AS time_ms,
        avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
    FROM (FROM bars UNPIVOT INCLUDE NULLS (value FOR metric IN (volume, price, volatility, vwap)))
    JOIN intervals ON interval_name <> '15m'
    GROUP BY symbol, metric, interval_name, time_ms
    QUALIFY rank() OVER (PARTITION BY symbol, metric, interval_name ORDER BY time_ms DESC) <= 100
),
look_backs AS (
    SELECT interval_name, symbol,
        list(price ORDER BY minute_ms) AS price, list(volume ORDER BY minute_ms) AS volume
    FROM (SELECT *, max(minute_ms) OVER () AS as_of_ms FROM bars)
    JOIN intervals ON minute_ms >= as_of_ms - 2 * width_ms AND interval_name <> '1m'
    GROUP BY ALL
)
SELECT 'data' AS route, * FROM buckets
UNION ALL BY NAME
SELECT DISTINCT 'symbols' AS route, symbol FROM bars
UNION ALL BY NAME
SELECT 'latest' AS route, unnest(['volume', 'price', 'volatility', 'vwap']) AS metric,
    (SELECT max(minute_ms) FROM bars) AS time_ms
UNION ALL BY NAME
SELECT 'changes' AS route, symbol, interval_name,
    (price[-1] - price[1]) / nullif(price[1], 0) * 100 AS price_change,
    (volume[-1] - volume[1]) / nullif(volume[1], 0) * 100 AS volume_change
FROM look_backs
