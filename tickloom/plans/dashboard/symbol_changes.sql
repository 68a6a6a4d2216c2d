SELECT interval_name, symbol, earliest_price, latest_price, earliest_volume, latest_volume,
    price_change, volume_change
FROM latest_changes
