SELECT row_id, status, leg_id,
    if(status = 'closed', 'OPEX', NULL) AS exit_trigger,
    if(status = 'closed', 'Assignment', NULL) AS exit_trade,
    if(status = 'closed', und_price, NULL) AS exit_und_price,
    if(status = 'closed', closed_at, NULL) AS exit_fill_time
FROM closeout_decisions WHERE job = 'assigned'
