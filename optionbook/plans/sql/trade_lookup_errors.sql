SELECT request_id, portfolio_id,
    CASE WHEN symbol IS NULL OR regexp_full_match(symbol, '[\t-\r\x{85}\pZ]*') THEN 'blank_symbol'
        WHEN trade_no <= 0 THEN 'bad_trade_no' ELSE 'not_found' END AS reason,
    if(reason = 'not_found',
        concat('No trades found for symbol ''', symbol, '''', ' with ID=' || trade_no), NULL) AS message
FROM read_requests
WHERE request_kind = 'trade' AND request_id NOT IN (SELECT request_id FROM trade_lookup)
