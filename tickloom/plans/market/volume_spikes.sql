SELECT symbol, timestamp_ms, value AS total_trade_volume,
    count(*) OVER hour_before AS baseline_bars, avg(value) OVER hour_before AS baseline_volume,
    value / baseline_volume AS spike_ratio
FROM volumes
WHERE value IS NOT NULL
WINDOW hour_before AS (
    PARTITION BY symbol ORDER BY timestamp_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_bars >= 5 AND baseline_volume > 0 AND round(spike_ratio, 6) >= 5
