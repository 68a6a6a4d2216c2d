SELECT *, make_timestamp(timestamp_ms * 1000)::DATE AS bar_date
FROM current_bars
