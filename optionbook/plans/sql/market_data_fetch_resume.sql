-- Requests are made in the order of their keys, in batches of 50, and the stop comes after half of those.
SELECT * EXCLUDE (times_requested),
    (row_number() OVER (kind ORDER BY request_key) - 1) // 50 < (count(*) OVER kind + 49) // 50 // 2
        AS stored_before_stop,
    times_requested
FROM market_data_fetch
WINDOW kind AS (PARTITION BY request_kind)
