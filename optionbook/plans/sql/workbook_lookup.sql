SELECT w.portfolio_id, book_role,
    CASE count(file_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
    count(file_id) AS matches, if(matches = 1, max(file_id), NULL) AS file_id,
    coalesce(list(folder ORDER BY folder) FILTER (folder IS NOT NULL), []) AS folders
FROM (
    SELECT portfolio_id, unnest(['ledger', 'snapshot']) AS book_role, unnest([ledger_book, snapshot_book]) AS name
    FROM portfolios) w
LEFT JOIN book_files f ON f.portfolio_id = w.portfolio_id AND lower(file_name) = lower(name)
GROUP BY w.portfolio_id, book_role
