WITH ends AS (
    SELECT metric, interval_name, symbol,
        first(value ORDER BY timestamp_ms, batch_id, record_id) AS earliest,
        last(value ORDER BY timestamp_ms, batch_id, record_id) AS latest
    FROM (SELECT *, (SELECT max(timestamp_ms) FROM price_trends_log) AS as_of_ms FROM intervals)
    JOIN revisions ON timestamp_ms BETWEEN as_of_ms - 2 * width_ms AND as_of_ms
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT interval_name, symbol,
    p.earliest AS earliest_price, p.latest AS latest_price,
    v.earliest AS earliest_volume, v.latest AS latest_volume,
    (p.latest - p.earliest) / nullif(p.earliest, 0) * 100 AS price_change,
    (v.latest - v.earliest) / nullif(v.earliest, 0) * 100 AS volume_change
FROM (FROM ends WHERE metric = 'price') p
LEFT JOIN (FROM ends WHERE metric = 'volume') v USING (interval_name, symbol)
