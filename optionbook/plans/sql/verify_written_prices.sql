SELECT row_id, section_key, export_id, price AS expected, stored,
    CASE WHEN coalesce(price, stored) IS NULL OR abs(price - stored) <= 0.001::DOUBLE THEN 'ok'
        WHEN stored IS NULL THEN 'missing' WHEN price IS NULL THEN 'not_comparable' ELSE 'mismatch' END AS status
FROM snapshot_cells JOIN document_entries USING (portfolio_id, section_key, symbol)
WHERE age = 1
QUALIFY row_number() OVER (PARTITION BY row_id, section_key ORDER BY place DESC) = 1
