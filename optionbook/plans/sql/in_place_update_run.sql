-- The tables after each step, and the cells in which successive ones differ.
WITH edited_legs AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (is_closed, exit_trigger, exit_trade, notes, exit_und_price, exp_date) FROM clean_legs)
    JOIN ledger_row_edits USING (leg_id)),
edited_rows AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (portfolio_id, row_pos, symbol, position_size, last_price, sc_current_ask, held_ticker)
        FROM clean_snapshot)
    JOIN snapshot_block_edits USING (row_id)),
priced_rows AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (portfolio_id, last_price, sc_current_ask, sp_current_ask, lc_contract_value, lp_contract_value)
        FROM edited_rows)
    JOIN (WITH snapshot_rows AS (FROM edited_rows) FROM ({{price_export_apply}})) USING (row_id)),
closed_legs AS MATERIALIZED (
    WITH trade_legs AS (FROM edited_legs), snapshot_rows AS (FROM priced_rows) FROM ({{expiry_closeout_ledger}})),
cleared_rows AS MATERIALIZED (
    WITH trade_legs AS (FROM edited_legs), snapshot_rows AS (FROM priced_rows) FROM ({{expiry_closeout_snapshot}})),
versions AS (
    SELECT 'row_edits' AS step_name, 'ledger' AS table_name, leg_id AS row_key, a.portfolio_id,
        to_json(a) AS old_row, to_json(b) AS new_row
    FROM clean_legs a JOIN ledger_row_edits b USING (leg_id)
    UNION ALL
    SELECT 'block_edits', 'snapshot', row_id, a.portfolio_id, to_json(a), to_json(b)
    FROM clean_snapshot a JOIN snapshot_block_edits b USING (row_id)
    UNION ALL
    SELECT 'prices', 'snapshot', row_id, a.portfolio_id, to_json(a), to_json(b)
    FROM edited_rows a JOIN priced_rows b USING (row_id)
    UNION ALL
    SELECT 'closeout', 'ledger', leg_id, a.portfolio_id, to_json(a), to_json(b)
    FROM edited_legs a JOIN closed_legs b USING (leg_id)
    UNION ALL
    SELECT 'closeout', 'snapshot', row_id, a.portfolio_id, to_json(a), to_json(b)
    FROM priced_rows a JOIN cleared_rows b USING (row_id)),
cells AS (
    SELECT *, old_row ->> column_name AS old, new_row ->> column_name AS new,
        CASE WHEN column_name LIKE '%date' THEN 'date' WHEN column_name LIKE '%time' THEN 'time'
            WHEN column_name IN ('is_closed', 'exit_trigger', 'exit_trade', 'notes', 'position_size') THEN 'text'
            ELSE 'number' END AS kind
    FROM (SELECT *, unnest(json_keys(new_row)) AS column_name FROM versions))
SELECT step_name, table_name, row_key, column_name, portfolio_id,
    if(kind = 'text', old, NULL) AS old_text, if(kind = 'text', new, NULL) AS new_text,
    if(kind = 'number', old, NULL)::DOUBLE AS old_number, if(kind = 'number', new, NULL)::DOUBLE AS new_number,
    if(kind = 'date', old, NULL)::DATE AS old_date, if(kind = 'date', new, NULL)::DATE AS new_date,
    if(kind = 'time', old, NULL)::TIMESTAMPTZ AS old_time, if(kind = 'time', new, NULL)::TIMESTAMPTZ AS new_time
FROM cells
WHERE old IS DISTINCT FROM new
    AND (kind <> 'number' OR TRY_CAST(old AS DOUBLE) IS DISTINCT FROM TRY_CAST(new AS DOUBLE))
