-- Each position's campaign, with its numbers of legs.
SELECT row_id, k.portfolio_id, ticker, k.trade_no, status, count(leg_id) AS legs,
    count(leg_id) FILTER (is_closed IS DISTINCT FROM 'Y') AS open_legs,
    count(leg_id) FILTER (is_closed IS DISTINCT FROM 'Y' AND position_code = 'SC') AS open_short_calls
FROM resolve_trade_keys k
LEFT JOIN trade_legs l ON l.portfolio_id = k.portfolio_id AND l.symbol = ticker AND l.trade_no = k.trade_no
GROUP BY ALL
