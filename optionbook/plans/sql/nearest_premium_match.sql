WITH judged AS (
    SELECT row_id, sc_book_price,
        count(*) FILTER (exp_date = sc_exp_date AND strike_price = sc_strike_price) AS survivors,
        CASE WHEN count(leg_id) = 0 THEN 'no_open_leg'
            WHEN count(*) FILTER (exp_date = sc_exp_date) = 0 THEN 'no_expiry_match'
            WHEN survivors = 0 THEN 'no_strike_match'
            WHEN survivors > 1 AND sc_book_price IS NULL THEN 'no_premium' ELSE 'matched' END AS status,
        first(leg_id ORDER BY abs(premium - sc_book_price), leg_pos, leg_id)
            FILTER (exp_date = sc_exp_date AND strike_price = sc_strike_price) AS nearest
    FROM keyed_positions LEFT JOIN open_calls USING (portfolio_id, ticker, trade_no)
    WHERE sc_exp_date IS NOT NULL AND key_status = 'ok' AND has_tranche
    GROUP BY row_id, sc_book_price)
SELECT row_id, status, leg_id, premium AS parsed_premium, abs(premium - sc_book_price) AS premium_diff,
    nullif(count(leg_id) OVER (PARTITION BY leg_id), 0) AS claims
FROM judged LEFT JOIN open_calls ON leg_id = if(status = 'matched', nearest, NULL)
