WITH checked AS (
    SELECT symbol, timestamp_ms, 1e-9 * abs(rolling_avg_price) AS noise, unnest([
        if(abs(avg_trade_size * trade_count - total_trade_volume) > 1e-9 * abs(total_trade_volume),
            'sizes_add_up', NULL),
        if(abs(price_momentum - price_range) > noise, 'momentum_is_range', NULL),
        if(trade_count = 1 AND price_range > noise, 'one_trade_has_no_range', NULL),
        if(price_volatility > price_range + noise, 'volatility_within_range', NULL),
        if(abs(vwap - rolling_avg_price) > price_range + noise, 'vwap_within_range', NULL)
    ]) AS rule
    FROM current_bars
)
SELECT symbol, timestamp_ms, rule FROM checked WHERE rule IS NOT NULL
