WITH tagged AS (
    SELECT *, first_value(leg_id) OVER (PARTITION BY portfolio_id, guid_lookup ORDER BY row_pos, leg_id) AS original,
        row(symbol, trade_no, position_code, is_closed, exp_date, strike_price, entry_trade, entry_fill_time,
            entry_und_price, exit_trigger, exit_und_price, exit_fill_time, exit_trade, notes) AS cells,
        position_code IS NOT DISTINCT FROM 'SC' AND is_closed IS DISTINCT FROM 'Y' AS is_open_call
    FROM clean_legs WHERE guid_lookup <> '')
SELECT c.leg_id, c.portfolio_id, o.leg_id AS original_leg_id, c.cells IS NOT DISTINCT FROM o.cells AS is_identical,
    c.is_open_call AND o.is_open_call AS both_open_calls
FROM tagged c JOIN tagged o ON o.leg_id = c.original AND o.leg_id <> c.leg_id
