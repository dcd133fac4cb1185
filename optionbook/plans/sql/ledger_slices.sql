SELECT request_id, row_pos,
    if(list_contains(wanted, 'symbol'), l.symbol, NULL) AS symbol,
    if(list_contains(wanted, 'position_code'), position_code, NULL) AS position_code,
    if(list_contains(wanted, 'is_closed'), is_closed, NULL) AS is_closed,
    if(list_contains(wanted, 'entry_trade'), entry_trade, NULL) AS entry_trade,
    if(list_contains(wanted, 'exit_trade'), exit_trade, NULL) AS exit_trade
FROM (
    SELECT *, ['symbol', 'position_code', 'is_closed', 'entry_trade', 'exit_trade'] AS readable,
        if(len(column_names) > 0, column_names, readable) AS wanted
    FROM read_requests WHERE request_kind = 'slice') r
JOIN (SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS size FROM trade_legs) l USING (portfolio_id)
WHERE len(list_filter(wanted, lambda name: list_contains(readable, name))) = len(wanted)
    AND row_pos >= coalesce(if(start_row < 0, start_row + size, start_row), 0)
    AND (end_row IS NULL OR row_pos < if(end_row < 0, end_row + size, end_row))
