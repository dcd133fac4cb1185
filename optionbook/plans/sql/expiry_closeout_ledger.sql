SELECT leg_id, l.portfolio_id, l.row_pos,
    if(row_id IS NULL, is_closed, 'Y') AS is_closed,
    if(row_id IS NULL, exit_trigger, 'OPEX') AS exit_trigger,
    if(row_id IS NULL, exit_und_price, und_price) AS exit_und_price,
    if(row_id IS NULL, exit_fill_time, closed_at) AS exit_fill_time,
    if(row_id IS NULL, exit_trade, 'Expiration') AS exit_trade
FROM clean_legs l LEFT JOIN (SELECT * FROM closeout_decisions WHERE job = 'expired') USING (leg_id)
