SELECT t.row_id, t.portfolio_id, coalesce(q.ask, 0) AS ask,
    if(DATE '2026-06-19' > midpoint, second_limit, first_limit) AS max_amount,
    CASE WHEN q.ask IS NULL THEN 'no_ask' WHEN q.ask <= max_amount THEN 'buy_back' ELSE 'hold' END AS decision
FROM buyback_terms t
JOIN option_legs l ON l.row_id = t.row_id AND section_key = 'short_calls'
JOIN current_option_lines q ON q.underlying = l.underlying AND q.expiry = l.expiry AND contract_symbol = canonical_symbol
WHERE sc_exp_date >= DATE '2026-06-19' AND sc_book_date <= sc_exp_date AND sc_book_price IS NOT NULL
    AND coalesce(q.bid, q.ask) IS NOT NULL
