-- Every received price document with its verdict.
SELECT export_id, portfolio_id, document, created_at,
    CASE WHEN NOT ends_with(file_name, '.json') THEN 'temporary'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.identity.wkb') IS DISTINCT FROM 'VARCHAR' OR created_at IS NULL THEN 'bad_identity'
        WHEN EXISTS (SELECT 1 FROM section_list
            WHERE json_type(document, '$.' || section_key || '.prices') IS DISTINCT FROM 'ARRAY') THEN 'missing_section'
        WHEN lower(json_extract_string(document, '$.identity.wkb')) = lower(snapshot_book) THEN 'ok'
        ELSE 'other_workbook' END AS status
FROM (
    SELECT *, if(json_valid(body), body, NULL) AS document, json_extract_string(document, '$.identity.created') AS created,
        if(regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?'),
            timezone('America/New_York', TRY_CAST(created AS TIMESTAMP)), NULL) AS created_at
    FROM price_exports)
LEFT JOIN portfolios USING (portfolio_id)
