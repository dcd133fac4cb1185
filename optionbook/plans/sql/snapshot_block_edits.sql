SELECT row_id, portfolio_id, row_pos, symbol,
    if(map_contains(new, 'position_size'), new['position_size'].position_size, position_size) AS position_size,
    if(map_contains(new, 'last_price'),
        if(isfinite(new['last_price'].last_price), new['last_price'].last_price, NULL), last_price) AS last_price,
    if(map_contains(new, 'sc_current_ask'),
        if(isfinite(new['sc_current_ask'].sc_current_ask), new['sc_current_ask'].sc_current_ask, NULL),
        sc_current_ask) AS sc_current_ask
FROM clean_snapshot LEFT JOIN (
    SELECT portfolio_id, row_pos, map_from_entries(list((name, new_row))) AS new
    FROM (
        SELECT *
        FROM (
            SELECT *, unnest(new_rows) AS new_row, start_row + generate_subscripts(new_rows, 1) - 1 AS row_pos
            FROM block_edits WHERE block_id NOT IN (SELECT edit_ref FROM rejected_edits WHERE edit_kind = 'block'))
        JOIN (SELECT unnest(['position_size', 'last_price', 'sc_current_ask']) AS name)
            ON coalesce(len(column_names), 0) = 0 OR list_contains(column_names, name)
        QUALIFY row_number() OVER (PARTITION BY portfolio_id, row_pos, name ORDER BY submitted_at DESC, block_id DESC) = 1)
    GROUP BY ALL) USING (portfolio_id, row_pos)
