SELECT underlying, expiry, contract_symbol, fetch_id, coalesce(l.bid, l.ask) IS NOT NULL AS has_quote,
    (l.bid IS NULL) <> (l.ask IS NULL) AS one_sided,
    if(has_quote, coalesce(l.bid, 0), NULL) AS bid,
    if(has_quote, coalesce(l.ask, 0), NULL) AS ask,
    if(has_quote, l.last_price, NULL) AS last_price
FROM current_option_lines l
