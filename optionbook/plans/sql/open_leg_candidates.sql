SELECT row_id, leg_id, count(*) OVER (PARTITION BY row_id) AS candidates,
    coalesce(exp_date = sc_exp_date, false) AS same_expiry,
    coalesce(strike_price = sc_strike_price, false) AS same_strike,
    NOT has_tranche AND candidates = 1 AS matches_by_id
FROM keyed_positions JOIN open_calls USING (portfolio_id, ticker, trade_no)
WHERE sc_dte <= 0 AND sc_intrinsic_value = 0
