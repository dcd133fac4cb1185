SELECT leg_id, portfolio_id, symbol, trade_no,
    row_number() OVER (PARTITION BY portfolio_id, symbol, trade_no ORDER BY row_pos, leg_id) AS call_no,
    exp_date, strike_price, exit_trigger, exit_trade
FROM trade_legs
WHERE position_code = 'SC' AND is_closed = 'Y'
