-- The outcomes of all five sections, with the first row of each one's ticker or contract.
SELECT *, price IS NOT NULL AS success,
    min(row_pos) OVER (PARTITION BY portfolio_id, section_key, lookup_symbol) AS symbol_pos
FROM snapshot_cells JOIN (
    SELECT row_id, 'equity' AS section_key, ticker AS lookup_symbol, price FROM equity_price_run
    UNION ALL
    SELECT row_id, section_key, regexp_replace(raw_symbol, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
        if(section_key LIKE 'short%', ask, bid)::DOUBLE
    FROM option_legs l
    LEFT JOIN current_option_quotes q
        ON q.underlying = l.underlying AND q.expiry = l.expiry AND contract_symbol = canonical_symbol
    WHERE is_valid) USING (row_id, section_key)
