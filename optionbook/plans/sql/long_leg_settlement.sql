SELECT leg_id, position_code, 'Y' AS is_closed, 'OPEX' AS exit_trigger, close_price AS exit_und_price,
    timezone('America/New_York', exp_date + TIME '16:00') AS exit_fill_time,
    if(sign(close_price - strike_price::DOUBLE) = if(position_code = 'LC', 1, -1), 'Exercise', 'Expiration') AS exit_trade
FROM trade_legs l JOIN last_close ON ticker = symbol
WHERE l.is_closed IS DISTINCT FROM 'Y' AND position_code IN ('LC', 'LP') AND exp_date = DATE '2026-06-19'
    AND strike_price IS NOT NULL AND close_price IS NOT NULL
