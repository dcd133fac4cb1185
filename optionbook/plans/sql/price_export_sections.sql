SELECT portfolio_id, section_key, symbol_column, target_column, count(row_id) AS total,
    count(*) FILTER (success) AS succeeded, count(*) FILTER (NOT success) AS failed,
    coalesce(list(coalesce(symbol, '') ORDER BY symbol_pos, row_pos) FILTER (NOT success), []) AS failed_symbols
FROM portfolios JOIN section_list ON true LEFT JOIN priced_cells USING (portfolio_id, section_key)
GROUP BY ALL
