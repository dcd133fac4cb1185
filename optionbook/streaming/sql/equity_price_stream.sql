SELECT ticker, last(price ORDER BY fetched_at, quote_id) FILTER (q.price IS NOT NULL) AS price,
    max(fetched_at) FILTER (q.price IS NOT NULL) AS priced_at, max(fetched_at) AS last_seen_at,
    last(q.price IS NULL ORDER BY fetched_at, quote_id) AS is_stale
FROM quote_prices q
GROUP BY ticker
