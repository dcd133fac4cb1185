-- Each position's midpoint, last trading day, and limits for the two halves of its term.
SELECT s.*, sc_book_date + floor((sc_exp_date - sc_book_date) / 2)::INT AS midpoint, last_day,
    round(TRY_CAST(sc_book_price::VARCHAR AS DECIMAL(18, 2))::DECIMAL(24, 2) * 0.2, 2)::DECIMAL(18, 2) AS first_limit,
    round(TRY_CAST(sc_book_price::VARCHAR AS DECIMAL(18, 2))::DECIMAL(24, 2) * 0.1, 2)::DECIMAL(18, 2) AS second_limit
FROM clean_snapshot s
LEFT JOIN (
    SELECT sc_exp_date, max(day) AS last_day
    FROM (SELECT sc_exp_date, sc_exp_date - unnest(range(366))::INT AS day FROM snapshot_rows GROUP BY sc_exp_date)
    WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
    GROUP BY sc_exp_date) USING (sc_exp_date)
