SELECT underlying, expiry, contracts, if(count(fetch_id) > 0, 'ok', 'failed') AS status, max(fetch_id) AS fetch_id,
    count(*) FILTER (side = 'call') AS call_lines, count(*) FILTER (side = 'put') AS put_lines,
    count(DISTINCT contract_symbol) FILTER (list_contains(contracts, contract_symbol)) AS contracts_listed
FROM (
    SELECT underlying, expiry, list_sort(list(DISTINCT canonical_symbol)) AS contracts
    FROM option_legs WHERE is_valid GROUP BY ALL)
LEFT JOIN newest_chain_lines USING (underlying, expiry)
GROUP BY underlying, expiry, contracts
