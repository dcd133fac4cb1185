-- The cells of the row edits that are not refused.
SELECT * FROM row_edit_cells WHERE edit_id NOT IN (SELECT edit_ref FROM rejected_edits WHERE edit_kind = 'row')
