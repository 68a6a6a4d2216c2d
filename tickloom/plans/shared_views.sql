-- The views on which the SQL statements of the plans build.
WITH
intervals(interval_name, width_ms) AS (
    VALUES ('1m', 60000), ('5m', 300000), ('15m', 900000), ('30m', 1800000), ('1h', 3600000)
),
decimal_text(pattern) AS (
    VALUES (' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
),
subscribed_topics AS (
    SELECT 'trades_' || lower(symbol) AS topic FROM tracked_symbols
),

-- Valid trades from the archive and the feed. minute_ms is the start of a trade's minute.
archive_trades AS (
    SELECT *, epoch_us(trade_time) // 1000 AS trade_time_ms,
        trade_time_ms // 60000 * 60000 AS minute_ms,
        DATE '1970-01-01' + (trade_time_ms // 86400000)::INTEGER AS trade_date
    FROM trade_archive
    WHERE symbol <> '' AND epoch_us(trade_time) BETWEEN 0 AND 253402300799999999
        AND isfinite(price) AND price >= 0 AND isfinite(quantity) AND quantity >= 0
),
typed_feed AS (
    SELECT * REPLACE (
        if(regexp_full_match(price, (FROM decimal_text)), try_cast(price AS DOUBLE), NULL) AS price,
        if(regexp_full_match(quantity, (FROM decimal_text)), try_cast(quantity AS DOUBLE), NULL)
            AS quantity
    )
    FROM trade_feed
),
feed_trades AS (
    SELECT *, trade_time_ms // 60000 * 60000 AS minute_ms
    FROM typed_feed
    WHERE symbol <> '' AND trade_time_ms BETWEEN 0 AND 253402300799999
        AND isfinite(price) AND price >= 0 AND isfinite(quantity) AND quantity >= 0
),

-- Messages. DuckDB tolerates trailing commas, NaN and Infinity, which JSON does not.
message_objects AS (
    SELECT *, try(decode(payload)) AS body_text,
        regexp_replace(body_text, '"([^"\\]|\\.)*"', '""', 'g') AS outline,
        if(
            json_valid(body_text) AND regexp_matches(outline, '^\s*[{]')
                AND NOT regexp_matches(outline, '(?i),\s*[]}]|nan|inf'),
            body_text, NULL
        ) AS body
    FROM trade_messages
),
message_fields AS (
    SELECT *,
        if(json_type(body, '$.symbol') = 'VARCHAR', body ->> '$.symbol', NULL) AS symbol,
        try_cast(if(json_type(body, '$.tradeTime') LIKE '%BIGINT', body ->> '$.tradeTime', NULL)
            AS BIGINT) AS trade_time_ms,
        try_cast(if(json_type(body, '$.tradeId') LIKE '%BIGINT', body ->> '$.tradeId', NULL)
            AS BIGINT) AS trade_id,
        if(regexp_full_match(body ->> '$.price', (FROM decimal_text)),
            try_cast(body ->> '$.price' AS DOUBLE), NULL) AS price,
        if(regexp_full_match(body ->> '$.quantity', (FROM decimal_text)),
            try_cast(body ->> '$.quantity' AS DOUBLE), NULL) AS quantity,
        if(json_type(body, '$.isBuyerMaker') = 'BOOLEAN',
            (body ->> '$.isBuyerMaker') = 'true', NULL) AS is_buyer_maker,
        if(json_type(body, '$.maker') = 'BOOLEAN', (body ->> '$.maker') = 'true', NULL) AS maker
    FROM message_objects
),
inspected_messages AS MATERIALIZED (
    SELECT * EXCLUDE (body_text, outline, body), CASE
            WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN (symbol <> '') IS NOT TRUE THEN 'bad_symbol'
            WHEN (trade_time_ms BETWEEN 0 AND 253402300799999) IS NOT TRUE THEN 'bad_time'
            WHEN (isfinite(price) AND price >= 0) IS NOT TRUE THEN 'bad_price'
            WHEN (isfinite(quantity) AND quantity >= 0) IS NOT TRUE THEN 'bad_quantity'
        END AS reason
    FROM message_fields
),
message_trades AS (
    SELECT *, trade_time_ms // 60000 * 60000 AS minute_ms
    FROM inspected_messages
    WHERE reason IS NULL
),
subscribed_trades AS (
    FROM message_trades WHERE topic IN (FROM subscribed_topics)
),
first_sightings AS (
    FROM message_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_id
        ORDER BY delivery_no, broker_time, topic, partition_no, offset_no
    ) = 1
),
delivered_trades AS (
    SELECT *, coalesce(minute_ms + 60000 <= max(trade_time_ms) OVER earlier - 300000, false)
        AS too_late
    FROM message_trades
    WINDOW earlier AS (ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),

-- The metric store.
revisions AS (
    SELECT name AS metric, symbol, timestamp_ms, batch_id, record_id, written_ms,
        if(isfinite(raw), raw, NULL) AS value
    FROM (
        SELECT *, 'volume' AS name, total_trade_volume AS raw FROM trade_volume_log
        UNION ALL BY NAME
        SELECT *, 'price' AS name, rolling_avg_price AS raw FROM price_trends_log
        UNION ALL BY NAME
        SELECT *, 'volatility' AS name, price_volatility AS raw FROM volatility_log
        UNION ALL BY NAME
        SELECT *, 'vwap' AS name, vwap AS raw FROM vwap_log
    )
),
current_values AS (
    FROM revisions
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY metric, symbol, timestamp_ms ORDER BY batch_id DESC, record_id DESC
    ) = 1
),
prices AS (
    SELECT symbol, timestamp_ms, value FROM current_values WHERE metric = 'price'
),
volumes AS (
    SELECT symbol, timestamp_ms, value FROM current_values WHERE metric = 'volume'
),
current_records AS (
    SELECT c.symbol, c.timestamp_ms, trade_count, total_trade_volume, avg_trade_size,
        rolling_avg_price, price_momentum, price_volatility, price_range, vwap
    FROM current_values c
    LEFT JOIN trade_volume_log v ON c.metric = 'volume' AND c.record_id = v.record_id
    LEFT JOIN price_trends_log p ON c.metric = 'price' AND c.record_id = p.record_id
    LEFT JOIN volatility_log s ON c.metric = 'volatility' AND c.record_id = s.record_id
    LEFT JOIN vwap_log w ON c.metric = 'vwap' AND c.record_id = w.record_id
),
current_bars AS (
    SELECT symbol, timestamp_ms, max(if(
        isfinite(COLUMNS(* EXCLUDE (symbol, timestamp_ms))),
        COLUMNS(* EXCLUDE (symbol, timestamp_ms)), NULL
    ))
    FROM current_records
    GROUP BY symbol, timestamp_ms
),

-- Changes as of the newest price bar. An aggregate's first and last do not skip nulls.
look_back_ends AS (
    SELECT metric, interval_name, symbol,
        first(value ORDER BY timestamp_ms) AS earliest, last(value ORDER BY timestamp_ms) AS latest
    FROM (SELECT *, (SELECT max(timestamp_ms) FROM price_trends_log) AS as_of_ms FROM intervals)
    JOIN current_values ON timestamp_ms BETWEEN as_of_ms - 2 * width_ms AND as_of_ms
    GROUP BY ALL
),
latest_changes AS (
    SELECT interval_name, symbol,
        p.earliest AS earliest_price, p.latest AS latest_price,
        v.earliest AS earliest_volume, v.latest AS latest_volume,
        (p.latest - p.earliest) / nullif(p.earliest, 0) * 100 AS price_change,
        (v.latest - v.earliest) / nullif(v.earliest, 0) * 100 AS volume_change
    FROM (FROM look_back_ends WHERE metric = 'price') p
    LEFT JOIN (FROM look_back_ends WHERE metric = 'volume') v USING (interval_name, symbol)
),

-- Returns and their correlations.
minute_returns AS (
    SELECT p.symbol, p.timestamp_ms, (p.value - q.value) / q.value AS change
    FROM prices p
    JOIN prices q ON q.symbol = p.symbol AND q.timestamp_ms = p.timestamp_ms - 60000
    WHERE p.value > 0 AND q.value > 0
),
pair_correlations AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_minutes,
        if(min(a.change) < max(a.change) AND min(b.change) < max(b.change),
            corr(a.change, b.change), NULL) AS correlation
    FROM minute_returns a
    JOIN minute_returns b ON a.timestamp_ms = b.timestamp_ms AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol
)
