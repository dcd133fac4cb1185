SELECT portfolio_id, ticker, trade_no, exp_date, strike_price,
    coalesce(held, 0) AS position_rows, coalesce(booked, 0) AS open_legs,
    CASE WHEN booked IS NULL THEN 'snapshot_only' WHEN held IS NULL THEN 'ledger_only'
        WHEN held = booked THEN 'agreed' ELSE 'count_differs' END AS status
FROM (
    SELECT portfolio_id, ticker, trade_no, sc_exp_date AS exp_date, sc_strike_price AS strike_price, count(*) AS held
    FROM keyed_positions GROUP BY ALL)
FULL JOIN (
    SELECT portfolio_id, ticker, trade_no, exp_date, strike_price, count(*) AS booked
    FROM open_calls GROUP BY ALL) USING (portfolio_id, ticker, trade_no, exp_date, strike_price)
WHERE ticker IS NOT NULL AND trade_no IS NOT NULL AND exp_date IS NOT NULL AND strike_price IS NOT NULL
