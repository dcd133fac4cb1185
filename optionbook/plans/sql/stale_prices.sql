WITH failures AS (
    SELECT portfolio_id, section_key, json_extract_string(name, '$') AS symbol, age, created_at
    FROM (SELECT *, unnest(json_extract(summary, '$.failed_symbols[*]')) AS name FROM document_sections)
    WHERE symbol IS NOT NULL),
last_prices AS (
    SELECT * FROM document_entries WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, section_key, symbol ORDER BY age, place DESC) = 1)
SELECT portfolio_id, section_key, symbol, price AS last_price, p.created_at AS priced_at,
    count(DISTINCT f.created_at) AS failed_runs
FROM failures f LEFT JOIN last_prices p USING (portfolio_id, section_key, symbol)
WHERE p.age IS NULL OR f.age < p.age
GROUP BY ALL
HAVING min(f.age) = 1
