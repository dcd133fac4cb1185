SELECT ticker, close_price, bar_time
FROM (SELECT DISTINCT ticker FROM minute_bars)
LEFT JOIN (SELECT * FROM traded_bars WHERE bar_date = DATE '2026-06-19') USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC, bar_id DESC) = 1
