-- The five sections of every accepted document.
SELECT export_id, portfolio_id, created_at, section_key,
    dense_rank() OVER (PARTITION BY portfolio_id ORDER BY created_at DESC, export_id DESC) AS age,
    json_extract(document, '$.' || section_key || '.prices')::JSON[] AS prices,
    json_extract(document, '$.' || section_key || '.summary') AS summary
FROM checked_documents JOIN section_list ON true
WHERE status = 'ok'
