-- The words of each entry text, and the place of the last one that is a number.
SELECT leg_id, tokens, list_max(list_transform(tokens, lambda token, place: if(
    regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(token AS DOUBLE)), place, NULL))) AS place
FROM (
    SELECT leg_id, list_filter(regexp_split_to_array(entry_trade, '[\t-\r\x{85}\pZ]+'), lambda t: t <> '') AS tokens
    FROM trade_legs)
