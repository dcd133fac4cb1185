SELECT DISTINCT raw_symbol AS requested,
    CASE WHEN NOT is_valid THEN 'unparseable' WHEN c.underlying IS NULL THEN 'no_chain'
        WHEN has_quote IS NULL THEN 'not_listed' WHEN NOT has_quote THEN 'no_prices' ELSE 'ok' END AS status,
    bid::DOUBLE AS bid, ask::DOUBLE AS ask, last_price::DOUBLE AS last_price,
    if(has_quote, 0, NULL) AS bid_size, if(has_quote, 0, NULL) AS ask_size,
    if(has_quote, TIMESTAMPTZ '2026-06-19 20:00:00+00', NULL) AS quoted_at
FROM option_legs l
LEFT JOIN (SELECT DISTINCT underlying, expiry FROM option_chain) c ON c.underlying = l.underlying AND c.expiry = l.expiry
LEFT JOIN current_option_quotes q
    ON q.underlying = l.underlying AND q.expiry = l.expiry AND contract_symbol = canonical_symbol
