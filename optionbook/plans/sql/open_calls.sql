-- The ledger's open short calls with their premiums.
SELECT leg_id, portfolio_id, symbol AS ticker, trade_no, row_pos AS leg_pos, exp_date, strike_price, premium
FROM trade_legs JOIN entry_premiums USING (leg_id)
WHERE position_code = 'SC' AND is_closed IS DISTINCT FROM 'Y'
