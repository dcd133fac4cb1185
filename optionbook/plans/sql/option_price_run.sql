SELECT row_id, section_key, portfolio_id,
    row_number() OVER (PARTITION BY portfolio_id ORDER BY section_no, symbol_pos, row_pos) AS outcome_no,
    symbol AS raw_symbol, price, success
FROM priced_cells WHERE section_key <> 'equity'
