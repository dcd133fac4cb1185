SELECT ticker, bar_date, last(b.close_price ORDER BY b.bar_time, bar_id) AS close_price, max(b.bar_time) AS bar_time,
    last(b.close_price ORDER BY b.bar_time, bar_id)
        FILTER (timezone('America/New_York', b.bar_time)::TIME BETWEEN TIME '09:30' AND TIME '16:00') AS session_close
FROM (SELECT DISTINCT ticker, timezone('America/New_York', bar_time)::DATE AS bar_date FROM minute_bars)
LEFT JOIN traded_bars b USING (ticker, bar_date)
GROUP BY ticker, bar_date
