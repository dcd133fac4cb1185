SELECT portfolio_id, section_key, row_id, first_row + row_pos AS sheet_row, price AS expected
FROM priced_cells JOIN portfolios USING (portfolio_id)
WHERE success
QUALIFY row_number() OVER (PARTITION BY portfolio_id, section_key ORDER BY row_pos, row_id) = 1
