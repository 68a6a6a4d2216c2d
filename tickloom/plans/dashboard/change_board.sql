-- printf rounds an exact half to even; the tiny factor makes it round away from zero.
SELECT interval_name, symbol,
    row_number() OVER (
        PARTITION BY interval_name ORDER BY price_change DESC NULLS LAST, symbol
    )::INTEGER AS place,
    price_change, volume_change,
    coalesce(printf('%.2f%%', price_change * (1 + 1e-15) + 0.0), 'N/A') AS price_text,
    coalesce(printf('%.2f%%', volume_change * (1 + 1e-15) + 0.0), 'N/A') AS volume_text,
    CASE WHEN price_change >= 0 THEN 'up' WHEN price_change < 0 THEN 'down' END AS price_direction,
    CASE WHEN volume_change >= 0 THEN 'up' WHEN volume_change < 0 THEN 'down' END
        AS volume_direction
FROM latest_changes
WHERE interval_name <> '1m'
