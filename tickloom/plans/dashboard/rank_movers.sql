SELECT interval_name, symbol, price_change, volume_change,
    row_number() OVER (board ORDER BY price_change DESC NULLS LAST, symbol)::INTEGER
        AS price_desc_place,
    row_number() OVER (board ORDER BY price_change NULLS LAST, symbol)::INTEGER AS price_asc_place,
    row_number() OVER (board ORDER BY volume_change DESC NULLS LAST, symbol)::INTEGER
        AS volume_desc_place,
    row_number() OVER (board ORDER BY volume_change NULLS LAST, symbol)::INTEGER AS volume_asc_place
FROM latest_changes
WHERE interval_name <> '1m'
WINDOW board AS (PARTITION BY interval_name)
