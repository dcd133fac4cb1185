-- Every line of the option feed once, with blank prices as null.
SELECT fetch_id, underlying, expiry, fetched_at, side, seq, contract_symbol,
    if(isfinite(bid), bid, NULL) AS bid,
    if(isfinite(ask), ask, NULL) AS ask,
    if(isfinite(last_price), last_price, NULL) AS last_price,
    timezone('America/New_York', fetched_at)::DATE AS fetch_date,
    count(*) AS deliveries
FROM option_chain
GROUP BY ALL
