SELECT metric, symbol, timestamp_ms, value AS metric_value, batch_id
FROM current_values
