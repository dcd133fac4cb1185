-- The lines of each chain's newest fetch.
SELECT * FROM chain_lines
QUALIFY rank() OVER (PARTITION BY underlying, expiry ORDER BY fetched_at DESC, fetch_id DESC) = 1
