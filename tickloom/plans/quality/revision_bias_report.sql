WITH logged AS (
    SELECT metric, symbol, count(*) AS log_rows, count(DISTINCT timestamp_ms) AS bars,
        count(*) - count(DISTINCT (timestamp_ms, batch_id)) AS repeated_writes,
        max(of_bar) AS max_revisions, avg(value) AS avg_all
    FROM (
        SELECT *, count(*) OVER (PARTITION BY metric, symbol, timestamp_ms) AS of_bar FROM revisions
    )
    GROUP BY ALL
)
FROM logged
JOIN (SELECT metric, symbol, avg(value) AS avg_current FROM current_values GROUP BY ALL)
    USING (metric, symbol)
