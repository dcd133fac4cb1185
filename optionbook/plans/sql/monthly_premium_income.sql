SELECT *, sum(income) OVER (PARTITION BY portfolio_id ORDER BY entry_month) AS income_to_date
FROM (
    SELECT portfolio_id, entry_month, count(*) AS legs, count(*) FILTER (NOT readable) AS unreadable_legs,
        count(*) FILTER (is_closed = 'Y' AND exit_trade = 'Expiration') AS expired_legs,
        count(*) FILTER (is_closed = 'Y' AND exit_trade = 'Assignment') AS assigned_legs,
        sum(if(readable, 100 * TRY_CAST(tokens[2] AS BIGINT) * premium, 0)) AS income
    FROM (
        SELECT *, date_trunc('month', timezone('America/New_York', entry_fill_time))::DATE AS entry_month,
            follows_at AND regexp_full_match(tokens[2], '[0-9]{1,9}') AS readable
        FROM trade_legs JOIN entry_premiums USING (leg_id) JOIN entry_tokens USING (leg_id)
        WHERE position_code IN ('SC', 'SP') AND entry_fill_time IS NOT NULL)
    GROUP BY portfolio_id, entry_month)
