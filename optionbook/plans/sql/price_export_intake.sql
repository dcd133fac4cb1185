SELECT export_id, status, if(status = 'ok', created_at, NULL) AS created_at, entries, summary_agrees
FROM checked_documents LEFT JOIN (
    SELECT export_id, sum(len(prices))::BIGINT AS entries,
        bool_and(coalesce(json_type(summary, '$.failed_symbols') = 'ARRAY'
            AND TRY_CAST(json_extract(summary, '$.succeeded')::VARCHAR AS DOUBLE) = len(prices)
            AND TRY_CAST(json_extract(summary, '$.failed')::VARCHAR AS DOUBLE) = failures
            AND TRY_CAST(json_extract(summary, '$.total')::VARCHAR AS DOUBLE) = len(prices) + failures,
            false)) AS summary_agrees
    FROM (SELECT *, json_array_length(summary, '$.failed_symbols') AS failures FROM document_sections)
    GROUP BY export_id) USING (export_id)
