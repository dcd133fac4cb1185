-- The snapshot cells that the accepted documents write, each with the entry that wins.
SELECT row_id, section_key, price, export_id, created_at
FROM snapshot_cells JOIN document_entries USING (portfolio_id, section_key, symbol)
WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id, section_key ORDER BY age, place DESC) = 1
