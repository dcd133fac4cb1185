SELECT leg_id, portfolio_id, symbol, trade_no, position_code, is_closed, exp_date,
    if(exp_date < DATE '2026-06-19', DATE '2026-06-19' - exp_date, NULL)::INT AS days_overdue
FROM trade_legs
WHERE is_closed IS DISTINCT FROM 'Y'
