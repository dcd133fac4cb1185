SELECT ticker, position_rows, portfolios,
    CASE WHEN seen IS NULL THEN 'failed' WHEN close_price IS NULL THEN 'no_close' ELSE 'ok' END AS status,
    coalesce(seen, 0) AS bars, close_price, bar_time
FROM (
    SELECT ticker, count(*) AS position_rows, count(DISTINCT portfolio_id) AS portfolios
    FROM equity_price_run WHERE price_source = 'bars' AND ticker IS NOT NULL GROUP BY ticker)
LEFT JOIN (
    SELECT ticker, count(DISTINCT bar_id) AS seen
    FROM minute_bars WHERE timezone('America/New_York', bar_time)::DATE = DATE '2026-06-19' GROUP BY ticker
) USING (ticker)
LEFT JOIN last_close USING (ticker)
