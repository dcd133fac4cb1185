SELECT portfolio_id, section_key,
    row_number() OVER (PARTITION BY portfolio_id, section_key ORDER BY symbol_pos, row_pos) AS entry_no,
    regexp_replace(snapshot_book, '\.[^.]*$', '') || '.json' AS file_name, symbol, price
FROM priced_cells JOIN portfolios USING (portfolio_id)
WHERE success
