SELECT leg_id,
    if(map_contains(new, 'is_closed'), new['is_closed'].text, is_closed) AS is_closed,
    if(map_contains(new, 'exit_trigger'), new['exit_trigger'].text, exit_trigger) AS exit_trigger,
    if(map_contains(new, 'exit_trade'), new['exit_trade'].text, exit_trade) AS exit_trade,
    if(map_contains(new, 'notes'), new['notes'].text, notes) AS notes,
    if(map_contains(new, 'exit_und_price'), new['exit_und_price'].number, exit_und_price) AS exit_und_price,
    if(map_contains(new, 'exp_date'), new['exp_date'].day, exp_date) AS exp_date
FROM clean_legs LEFT JOIN (
    SELECT leg_id, map_from_entries(list((name, struct_pack(text, number, day)))) AS new
    FROM (
        SELECT * FROM accepted_edit_cells
        QUALIFY row_number() OVER (PARTITION BY leg_id, name ORDER BY submitted_at DESC, edit_id DESC, place DESC) = 1)
    GROUP BY leg_id) USING (leg_id)
