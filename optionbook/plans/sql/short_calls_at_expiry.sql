SELECT row_id, portfolio_id, symbol, if(sc_intrinsic_value = 0, 'expiration', 'assignment') AS event_type,
    sc_exp_date, sc_strike_price, sc_qty, sc_intrinsic_value
FROM clean_snapshot
WHERE sc_dte <= 0 AND sc_intrinsic_value >= 0
