-- The entries of the accepted documents; a price that is not a number is null.
SELECT export_id, portfolio_id, created_at, section_key, age, place,
    json_extract_string(entry, '$.symbol') AS symbol,
    if(json_type(entry, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(number), number, NULL) AS price
FROM (
    SELECT *, TRY_CAST(json_extract_string(entry, '$.price') AS DOUBLE) AS number
    FROM (SELECT *, unnest(prices) AS entry, generate_subscripts(prices, 1) AS place FROM document_sections))
