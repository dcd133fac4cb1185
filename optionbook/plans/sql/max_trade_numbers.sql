SELECT portfolio_id, symbol, max(trade_no) AS max_trade_no, count(DISTINCT trade_no) AS campaigns, count(*) AS legs
FROM trade_legs
WHERE NOT regexp_full_match(symbol, '[\t-\r\x{85}\pZ]*')
GROUP BY ALL
