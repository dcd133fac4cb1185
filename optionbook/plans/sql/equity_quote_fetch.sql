SELECT ticker, position_rows, portfolios, if(fetch_error IS NULL, payload, NULL) AS payload,
    if(quote_id IS NULL, 'no response', fetch_error) AS error_text
FROM (
    SELECT held_ticker AS ticker, count(*) AS position_rows, count(DISTINCT portfolio_id) AS portfolios
    FROM clean_snapshot WHERE position_size <> '' AND symbol IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT * FROM quote_prices WHERE quote_id IN (SELECT quote_id FROM equity_best_price)) USING (ticker)
