-- Share outcomes for each of the three scopes.
WITH scoped AS (
    SELECT *, 'all' AS scope FROM clean_snapshot WHERE position_size <> ''
    UNION ALL
    SELECT *, 'visible' FROM clean_snapshot WHERE NOT is_hidden
    UNION ALL
    SELECT *, 'selected' FROM clean_snapshot s WHERE EXISTS (
        SELECT 1 FROM (SELECT portfolio_id, first_row, unnest(selected_areas) AS area FROM portfolios) p
        WHERE p.portfolio_id = s.portfolio_id AND first_row + row_pos >= area.top_row
            AND first_row + row_pos < area.top_row::BIGINT + area.row_count))
SELECT scope, row_id, portfolio_id, symbol, held_ticker AS ticker,
    if(count(q.price) OVER (PARTITION BY scope, portfolio_id) > 0, 'quote', 'bars') AS price_source,
    if(price_source = 'quote', q.price, close_price) AS price,
    if(price_source = 'quote', q.price, close_price) IS NOT NULL AS success
FROM scoped
LEFT JOIN equity_best_price q ON q.ticker = held_ticker
LEFT JOIN last_close c ON c.ticker = held_ticker
