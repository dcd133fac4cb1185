SELECT portfolio_id, symbol, trade_no, count(*) AS legs,
    count(*) FILTER (position_code = 'SC') AS sc_legs,
    count(*) FILTER (position_code = 'SP') AS sp_legs,
    count(*) FILTER (position_code = 'LC') AS lc_legs,
    count(*) FILTER (position_code = 'LP') AS lp_legs,
    count(*) FILTER (position_code = 'LNG') AS share_legs,
    count(*) FILTER (is_closed IS DISTINCT FROM 'Y') AS open_legs,
    min(entry_fill_time) AS opened_at,
    if(open_legs = 0, max(exit_fill_time), NULL) AS closed_at,
    trade_no = max(trade_no) OVER (PARTITION BY portfolio_id, symbol) AS is_newest
FROM trade_legs
WHERE symbol IS NOT NULL AND trade_no IS NOT NULL
GROUP BY portfolio_id, symbol, trade_no
