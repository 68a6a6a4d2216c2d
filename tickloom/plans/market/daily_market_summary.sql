WITH days AS (
    SELECT trade_date, symbol, count(*) AS trade_count, sum(quantity) AS total_trade_volume,
        sum(price * quantity) AS turnover, turnover / nullif(total_trade_volume, 0) AS vwap,
        max(price) AS high_price, min(price) AS low_price
    FROM archive_trades
    WHERE symbol IN (FROM tracked_symbols)
    GROUP BY trade_date, symbol
)
SELECT *, turnover / nullif(sum(turnover) OVER market, 0) AS turnover_share,
    row_number() OVER (market ORDER BY trade_count DESC, symbol)::INTEGER AS activity_place
FROM days
WINDOW market AS (PARTITION BY trade_date)
