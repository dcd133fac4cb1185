SELECT edit_kind, edit_ref, reason, unknown_columns
FROM (
    SELECT 'row' AS edit_kind, edit_id AS edit_ref,
        coalesce(list_sort(list(DISTINCT name) FILTER (name NOT IN
            ('is_closed', 'exit_trigger', 'exit_trade', 'notes', 'exit_und_price', 'exp_date'))), []) AS unknown_columns,
        CASE WHEN count(l.leg_id) = 0 THEN 'unknown_row' WHEN len(unknown_columns) > 0 THEN 'unknown_column'
            WHEN bool_or(text <> '' AND (name = 'exit_und_price' AND number IS NULL OR name = 'exp_date' AND day IS NULL))
                THEN 'bad_value' END AS reason
    FROM row_edits e LEFT JOIN row_edit_cells USING (edit_id) LEFT JOIN trade_legs l ON l.leg_id = e.leg_id
    GROUP BY edit_id
    UNION ALL
    SELECT DISTINCT 'block', block_id, names,
        CASE WHEN coalesce(start_row, -1) < 0 THEN 'bad_start'
            WHEN start_row + coalesce(len(new_rows), 0) > coalesce(size, 0) THEN 'overrun'
            WHEN len(names) > 0 THEN 'unknown_column' END
    FROM (
        SELECT *, list_sort(list_distinct([coalesce(name, '') FOR name IN coalesce(column_names, [])
            IF coalesce(name, '') NOT IN ('position_size', 'last_price', 'sc_current_ask')])) AS names
        FROM block_edits)
    LEFT JOIN (SELECT portfolio_id, count(*) AS size FROM snapshot_rows GROUP BY ALL) USING (portfolio_id))
WHERE reason IS NOT NULL
