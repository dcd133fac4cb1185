SELECT s.row_id, s.symbol, s.sc_symbol, kept.sc_exp_date, kept.sc_strike_price, kept.sc_qty, kept.sc_book_date,
    kept.sc_fill_date, kept.sc_book_price, kept.sc_fill_delta, kept.sc_current_ask, kept.sc_current_delta,
    kept.sc_buy_back_cutoff, s.sc_intrinsic_value, s.sc_dte
FROM clean_snapshot s
LEFT JOIN (
    SELECT * FROM clean_snapshot
    WHERE row_id NOT IN (SELECT row_id FROM expiry_closeout WHERE status = 'closed')) kept ON kept.row_id = s.row_id
