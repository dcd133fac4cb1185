SELECT t.row_id, t.portfolio_id, fetch_id, fetched_at, cents AS ask,
    if(fetch_date > midpoint, second_limit, first_limit) AS max_amount
FROM buyback_terms t
JOIN option_legs l ON l.row_id = t.row_id AND section_key = 'short_calls'
JOIN (SELECT *, TRY_CAST(ask::VARCHAR AS DECIMAL(18, 2)) AS cents FROM chain_lines) ON contract_symbol = canonical_symbol
WHERE fetch_date BETWEEN sc_book_date AND sc_exp_date AND cents > 0 AND cents <= max_amount
QUALIFY row_number() OVER (PARTITION BY t.row_id ORDER BY fetched_at, fetch_id, side, seq) = 1
