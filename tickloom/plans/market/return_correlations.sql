SELECT symbol_a, symbol_b, common_minutes, correlation
FROM pair_correlations
WHERE common_minutes >= 3
