SELECT row_id, section_key, portfolio_id, symbol AS raw_symbol, day IS NOT NULL AS is_valid,
    if(is_valid, part.root, NULL) AS underlying, day AS expiry, if(is_valid, part.letter, NULL) AS option_right,
    if(is_valid, TRY_CAST(part.digits AS BIGINT) * 0.001, NULL)::DECIMAL(11, 3) AS strike,
    if(is_valid, replace(bare, ' ', ''), NULL) AS canonical_symbol
FROM (
    SELECT *, regexp_replace(symbol, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare,
        regexp_extract(bare, '^([A-Z][A-Z0-9]{0,5}) *([0-9]{6})([CP])([0-9]{8})$',
            ['root', 'ymd', 'letter', 'digits']) AS part,
        try_strptime('20' || part['ymd'], '%Y%m%d')::DATE AS day
    FROM snapshot_cells WHERE section_key <> 'equity' AND symbol <> '')
