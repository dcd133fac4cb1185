SELECT portfolio_id, count(*) AS expired_rows,
    count(*) FILTER (faults = 0 AND status = 'closed') AS closed_rows,
    count(*) FILTER (faults = 0 AND status <> 'closed') AS skipped_rows,
    greatest(count(*) FILTER (faults > 0) - 1, 0) AS unreached_rows,
    first(row_id ORDER BY row_pos, row_id) FILTER (faults > 0) AS halted_row_id,
    first(status ORDER BY row_pos, row_id) FILTER (faults > 0) AS halt_status
FROM (
    SELECT *, count(*) FILTER (status IN ('bad_symbol', 'unknown_trade', 'ambiguous'))
        OVER (PARTITION BY portfolio_id ORDER BY row_pos, row_id) AS faults
    FROM closeout_decisions WHERE job = 'expired')
GROUP BY portfolio_id
