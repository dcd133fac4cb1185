SELECT 'quote' AS request_kind, ticker AS request_key, if(error_text IS NULL, 'ok', 'failed') AS status, payload,
    NULL::BIGINT AS fetch_id, (error_text IS NULL)::BIGINT AS answer_rows, 1 AS times_requested
FROM equity_quote_fetch
UNION ALL
SELECT 'chain', underlying || ' ' || expiry, status, NULL, fetch_id, call_lines + put_lines, 1 FROM option_chain_fetch
UNION ALL
SELECT 'bars', ticker, if(bars > 0, 'ok', 'failed'), NULL, NULL, bars, 1 FROM fallback_bar_fetch
