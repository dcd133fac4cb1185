SELECT row_id, portfolio_id,
    max(coalesce(price, stored)) FILTER (section_key = 'equity') AS last_price,
    max(coalesce(price, stored)) FILTER (section_key = 'short_calls') AS sc_current_ask,
    max(coalesce(price, stored)) FILTER (section_key = 'short_puts') AS sp_current_ask,
    max(coalesce(price, stored)) FILTER (section_key = 'long_calls') AS lc_contract_value,
    max(coalesce(price, stored)) FILTER (section_key = 'long_puts') AS lp_contract_value
FROM snapshot_cells LEFT JOIN exported_cells USING (row_id, section_key)
GROUP BY ALL
