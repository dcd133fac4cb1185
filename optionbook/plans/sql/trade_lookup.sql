SELECT request_id, leg_id, row_pos, l.symbol, l.trade_no, position_code, is_closed, entry_trade
FROM read_requests r
JOIN trade_legs l ON l.portfolio_id = r.portfolio_id AND l.symbol = r.symbol
WHERE request_kind = 'trade' AND NOT regexp_full_match(r.symbol, '[\t-\r\x{85}\pZ]*')
    AND (r.trade_no IS NULL OR r.trade_no > 0 AND r.trade_no = l.trade_no)
