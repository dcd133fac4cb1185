-- The minute bars that have a close.
SELECT DISTINCT ticker, bar_id, bar_time, close_price, timezone('America/New_York', bar_time)::DATE AS bar_date
FROM minute_bars
WHERE isfinite(close_price)
