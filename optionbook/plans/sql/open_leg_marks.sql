SELECT leg_id, position_code, built AS contract_symbol, TRY_CAST(p.premium::VARCHAR AS DECIMAL(18, 2)) AS premium,
    if(position_code LIKE 'S_', ask, bid) AS mark,
    TRY_CAST(if(position_code LIKE 'S_', 1, -1)
        * (TRY_CAST(p.premium::VARCHAR AS DECIMAL(18, 2)) - mark::DECIMAL(20, 2)) AS DECIMAL(18, 2)) AS gain_per_share
FROM (
    SELECT *, replace(symbol, '.', '') AS root,
        CASE WHEN regexp_full_match(root, '[A-Z][A-Z0-9]{0,5}') AND year(exp_date) BETWEEN 2000 AND 2099
                AND strike_price BETWEEN 0 AND 99999.999
            THEN root || strftime(exp_date, '%y%m%d') || position_code[2] || printf('%08d', (strike_price * 1000)::BIGINT)
        END AS built
    FROM trade_legs WHERE is_closed IS DISTINCT FROM 'Y' AND position_code IN ('SC', 'SP', 'LC', 'LP')) l
JOIN entry_premiums p USING (leg_id)
LEFT JOIN current_option_quotes q ON underlying = root AND expiry = exp_date AND q.contract_symbol = built
