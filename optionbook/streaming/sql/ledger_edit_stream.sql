SELECT *
FROM ledger_row_edits JOIN (
    SELECT leg_id, count(DISTINCT edit_id) AS edits_applied, max(submitted_at) AS last_edited_at
    FROM accepted_edit_cells GROUP BY leg_id) USING (leg_id)
