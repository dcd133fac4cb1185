SELECT underlying, fetch_date, count(DISTINCT fetch_id) AS fetches, count(*) AS line_count,
    sum(deliveries - 1)::BIGINT AS redelivered,
    count(*) FILTER (contract_symbol IS NULL) AS unnamed,
    count(contract_symbol)
        - count(DISTINCT (fetch_id, expiry, contract_symbol)) FILTER (contract_symbol IS NOT NULL) AS relisted,
    count(*) FILTER (bid IS NULL AND ask IS NULL) AS unpriced,
    count(*) FILTER ((bid IS NULL) <> (ask IS NULL)) AS one_sided,
    count(*) FILTER (bid > ask) AS crossed
FROM chain_lines
GROUP BY underlying, fetch_date
