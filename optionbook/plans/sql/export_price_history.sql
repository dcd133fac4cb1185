WITH kept AS (
    SELECT * FROM document_entries WHERE symbol IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, section_key, symbol, created_at ORDER BY age, place DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, section_key, symbol ORDER BY created_at)
        - row_number() OVER (PARTITION BY portfolio_id, section_key, symbol, price ORDER BY created_at) AS run
    FROM kept)
SELECT portfolio_id, section_key, symbol, min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY portfolio_id, section_key, symbol ORDER BY min(created_at)) AS valid_to,
    price, count(*) AS confirmations
FROM runs
GROUP BY portfolio_id, section_key, symbol, price, run
