WITH texts AS (
    SELECT *, list_filter(regexp_split_to_array(trade, '[\t-\r\x{85}\pZ]+'), lambda t: t <> '') AS tokens,
        list_max(list_transform(tokens, lambda token, n: if(
            regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(token AS DOUBLE)), n, NULL))) AS place
    FROM (SELECT *, unnest([entry_trade, exit_trade]) AS trade, unnest([true, false]) AS is_entry FROM trade_legs)),
flows AS (
    SELECT *, CASE
        WHEN NOT is_entry AND trade IN ('Expiration', 'Assignment', 'Exercise') THEN 0
        WHEN place > 1 AND tokens[place - 1] = '@' AND regexp_full_match(tokens[2], '[0-9]{1,9}') THEN
            (MAP {'SELL': 1, 'BUY': -1, 'STO': 100, 'STC': 100, 'BTO': -100, 'BTC': -100})[tokens[1]]
            * tokens[2]::BIGINT * TRY_CAST(tokens[place]::DOUBLE::VARCHAR AS DECIMAL(18, 2)) END AS cash
    FROM texts),
campaigns AS (
    SELECT portfolio_id, symbol, trade_no, count(DISTINCT if(cash IS NULL, leg_id, NULL)) AS unreadable_legs,
        if(unreadable_legs = 0, sum(if(is_entry AND tokens[1] IN ('BUY', 'BTO'), -cash, 0)), NULL) AS invested,
        if(unreadable_legs = 0, sum(cash), NULL) AS profit,
        (timezone('America/New_York', max(exit_fill_time))::DATE
            - timezone('America/New_York', min(entry_fill_time))::DATE)::INT AS days_held
    FROM flows
    WHERE portfolio_id IS NOT NULL AND symbol IS NOT NULL AND trade_no IS NOT NULL
    GROUP BY portfolio_id, symbol, trade_no
    HAVING bool_and(is_closed IS NOT DISTINCT FROM 'Y'))
SELECT *, nullif(if(invested > 0 AND invested + profit > 0 AND days_held > 0,
    pow((invested + profit)::DOUBLE / invested::DOUBLE, 365 / days_held) - 1, NULL), 'inf'::DOUBLE) AS annual_growth
FROM campaigns
