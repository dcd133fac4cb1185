WITH inputs AS (
    SELECT *, CASE WHEN coalesce(eval_date_cell, '') IN ('', '0') THEN DATE '2026-06-19'
            WHEN regexp_full_match(eval_date_cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(eval_date_cell AS DATE) END AS day,
        regexp_replace(ask_override_cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS typed,
        if(regexp_full_match(typed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(typed AS DOUBLE)), TRY_CAST(typed AS DOUBLE), NULL) AS number,
        TRY_CAST(number::VARCHAR AS DECIMAL(18, 2)) AS override,
        TRY_CAST(sc_current_ask::VARCHAR AS DECIMAL(18, 2)) AS ask,
        day IS NOT NULL AND sc_book_date <= sc_exp_date AS has_term
    FROM buyback_terms WHERE sc_exp_date IS NOT NULL OR sc_book_date IS NOT NULL),
judged AS (
    SELECT *, CASE WHEN midpoint IS NULL OR day IS NULL THEN 'bad_date' WHEN NOT has_term THEN 'bad_term'
        WHEN first_limit IS NULL THEN 'bad_premium'
        WHEN ask IS NULL OR ask_override_cell <> '' AND number IS NULL THEN 'bad_ask' END AS error_code,
        if(has_term, if(day > midpoint, last_day, midpoint), NULL) AS cutoff_day
    FROM inputs)
SELECT row_id, timezone('America/New_York', cutoff_day + TIME '16:00') AS cutoff_at,
    if(has_term, if(day > midpoint, second_limit, first_limit), NULL) AS max_amount,
    if(error_code IS NULL, if(override > 0, override, ask) <= max_amount, NULL) AS buy_back, error_code
FROM judged
