SELECT portfolio_id, section_key, count(lookup_symbol) AS total_symbols, count(*) FILTER (success) AS updated_symbols,
    coalesce(list(lookup_symbol ORDER BY symbol_pos) FILTER (NOT success), []) AS failed_symbols,
    if(total_symbols = 0, 0, updated_symbols / total_symbols) AS success_rate
FROM portfolios JOIN section_list ON true
LEFT JOIN (
    SELECT DISTINCT portfolio_id, section_key, lookup_symbol, symbol_pos, success
    FROM priced_cells WHERE lookup_symbol IS NOT NULL) USING (portfolio_id, section_key)
GROUP BY portfolio_id, section_key
