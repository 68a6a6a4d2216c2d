WITH trades AS (
    SELECT *, max(trade_time_ms) OVER earlier - (minute_ms + 60000) AS behind_ms
    FROM message_trades
    WINDOW earlier AS (ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT lateness_ms, symbol, count(*) AS trade_count,
    count(*) FILTER (behind_ms >= lateness_ms) AS dropped_count,
    sum(if(behind_ms >= lateness_ms, quantity, 0)) AS dropped_volume
FROM (SELECT *, unnest([0, 60000, 300000, 900000, 3600000])::BIGINT AS lateness_ms FROM trades)
GROUP BY lateness_ms, symbol
