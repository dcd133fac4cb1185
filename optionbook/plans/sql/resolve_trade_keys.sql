WITH parsed AS (
    SELECT row_id, portfolio_id, held_ticker, if(contains(symbol, '_'), symbol[len(held_ticker) + 2:], NULL) AS suffix,
        regexp_replace(string_split(suffix, '.')[1], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS digits,
        if(regexp_full_match(digits, '\+?[0-9]+'), nullif(TRY_CAST(digits AS BIGINT), 0), NULL) AS typed_no,
        coalesce(NOT regexp_full_match(held_ticker, '[\t-\r\x{85}\pZ]*')
            AND (suffix IS NULL OR typed_no IS NOT NULL), false) AS is_valid
    FROM clean_snapshot),
keyed AS (
    SELECT row_id, portfolio_id, if(is_valid, held_ticker, NULL) AS ticker,
        if(is_valid, coalesce(typed_no, (
            SELECT max(l.trade_no) FROM trade_legs l
            WHERE l.portfolio_id = p.portfolio_id AND l.symbol = held_ticker AND l.trade_no > 0)), NULL) AS trade_no,
        if(is_valid, coalesce(contains(suffix, '.'), false), NULL) AS has_tranche
    FROM parsed p)
SELECT *, CASE WHEN ticker IS NULL THEN 'bad_symbol'
    WHEN EXISTS (SELECT 1 FROM trade_legs l
        WHERE l.portfolio_id = k.portfolio_id AND l.symbol = ticker AND l.trade_no = k.trade_no) THEN 'ok'
    ELSE 'unknown_trade' END AS status
FROM keyed k
