SELECT row_id, eval_date,
    timezone('America/New_York', if(eval_date > midpoint, last_day, midpoint) + TIME '16:00') AS cutoff_at,
    if(eval_date > midpoint, second_limit, first_limit) AS max_amount
FROM buyback_terms
JOIN (SELECT DATE '2026-06-19' + unnest(range(29))::INT AS eval_date) ON eval_date <= sc_exp_date
WHERE sc_book_date <= sc_exp_date AND sc_book_price IS NOT NULL
    AND isodow(eval_date) <= 5 AND eval_date NOT IN (SELECT holiday_date FROM market_holidays)
