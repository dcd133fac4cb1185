SELECT underlying, expiry, contract_symbol, fetch_id, fetched_at,
    coalesce(bid_cents, if(ask_cents IS NULL, NULL, 0)) AS bid,
    coalesce(ask_cents, if(bid_cents IS NULL, NULL, 0)) AS ask,
    (bid_cents IS NULL) <> (ask_cents IS NULL) AS one_sided
FROM (
    SELECT *, TRY_CAST(bid::VARCHAR AS DECIMAL(18, 2)) AS bid_cents, TRY_CAST(ask::VARCHAR AS DECIMAL(18, 2)) AS ask_cents
    FROM chain_lines WHERE contract_symbol IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY underlying, expiry, contract_symbol ORDER BY fetched_at DESC, fetch_id DESC, side, seq) = 1
