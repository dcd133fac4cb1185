SELECT row_id, portfolio_id, und_price,
    if(und_price > sc_strike_price::DOUBLE, 'Assignment', 'Expiration') AS exit_trade, status, leg_id
FROM closeout_decisions WHERE job = 'expiry_day'
