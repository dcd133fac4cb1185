SELECT leg_id, bar_time, close_price AS market_price,
    CASE WHEN bar_time IS NULL THEN 'no_bar' WHEN exit_und_price IS NULL THEN 'no_exit_price'
        WHEN abs(exit_und_price - close_price) > 0.02::DOUBLE * close_price THEN 'off_market' ELSE 'ok' END AS status
FROM (SELECT *, timezone('America/New_York', exit_fill_time)::DATE AS exit_date FROM clean_legs) l
LEFT JOIN traded_bars b ON ticker = symbol AND bar_date = exit_date AND bar_time <= exit_fill_time
WHERE is_closed = 'Y' AND exit_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-19'
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY bar_time DESC, bar_id DESC) = 1
