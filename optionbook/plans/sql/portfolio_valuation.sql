WITH shares AS (
    SELECT portfolio_id, sum(worth) AS share_value, count(*) - count(worth) AS unvalued_positions
    FROM (
        SELECT o.portfolio_id, regexp_replace(position_size, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS size,
            if(regexp_full_match(size, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(size AS DOUBLE)), TRY_CAST(size AS DOUBLE) * price, NULL) AS worth
        FROM equity_price_run o JOIN snapshot_rows USING (row_id))
    GROUP BY ALL),
calls AS (
    SELECT s.portfolio_id, sum(100::BIGINT * sc_qty * price) AS call_cost, count(*) - count(price) AS unvalued_calls
    FROM snapshot_rows s LEFT JOIN option_price_run o ON o.row_id = s.row_id AND section_key = 'short_calls'
    WHERE sc_qty > 0 GROUP BY ALL)
SELECT portfolio_id, coalesce(share_value, 0) AS share_value, coalesce(unvalued_positions, 0) AS unvalued_positions,
    coalesce(call_cost, 0) AS call_cost, coalesce(unvalued_calls, 0) AS unvalued_calls
FROM portfolios LEFT JOIN shares USING (portfolio_id) LEFT JOIN calls USING (portfolio_id)
