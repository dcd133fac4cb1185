SELECT ticker, coalesce(q.price, close_price) AS price,
    CASE WHEN q.price IS NOT NULL THEN 'quote' WHEN close_price IS NOT NULL THEN 'bars' ELSE 'none' END AS price_source,
    count(*) AS position_rows,
    count(*) FILTER (NOT success AND coalesce(q.price, close_price) IS NOT NULL) AS rescued_rows
FROM equity_price_run LEFT JOIN equity_best_price q USING (ticker) LEFT JOIN last_close USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker, q.price, close_price
