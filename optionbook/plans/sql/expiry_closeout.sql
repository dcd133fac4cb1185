SELECT row_id, portfolio_id, ticker, trade_no, status, leg_id FROM closeout_decisions WHERE job = 'expired'
