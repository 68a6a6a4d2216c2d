WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
    FROM pair_correlations
    WHERE common_minutes >= 20 AND round(correlation, 6) >= 0.5
),
reachable(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM prices
    UNION
    SELECT r.symbol, l.partner FROM reachable r JOIN links l ON l.symbol = r.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reachable.symbol) AS links
FROM reachable
GROUP BY symbol
