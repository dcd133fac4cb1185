-- Every share quote once, with the price in its payload.
WITH quotes AS (SELECT DISTINCT * FROM equity_quotes),
fields AS (
    SELECT quote_id, rank, name,
        regexp_replace(json_extract_string(object, '$.' || name), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
    FROM (SELECT quote_id, if(json_valid(payload), payload, NULL) AS object FROM quotes WHERE fetch_error IS NULL),
        (VALUES (1, 'lastPrice'), (2, 'last_price'), (3, 'regularMarketPrice'), (4, 'currentPrice'),
            (5, 'previousClose'), (6, 'previous_close')) AS f(rank, name))
SELECT quotes.*, price, price_field
FROM quotes LEFT JOIN (
    SELECT quote_id, arg_min(text, rank)::DOUBLE AS price, arg_min(name, rank) AS price_field
    FROM fields
    WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(text AS DOUBLE))
    GROUP BY quote_id) USING (quote_id)
