-- The line that counts for each contract, in cents, with missing sides still null.
SELECT underlying, expiry, contract_symbol, fetch_id,
    TRY_CAST(bid::VARCHAR AS DECIMAL(18, 2)) AS bid,
    TRY_CAST(ask::VARCHAR AS DECIMAL(18, 2)) AS ask,
    TRY_CAST(last_price::VARCHAR AS DECIMAL(18, 2)) AS last_price
FROM newest_chain_lines
WHERE contract_symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY underlying, expiry, contract_symbol ORDER BY side, seq) = 1
