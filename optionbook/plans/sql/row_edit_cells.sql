-- Every cell of every row edit, with its value read as a number and as a date.
SELECT edit_id, leg_id, submitted_at, place, coalesce(cell.column_name, '') AS name, cell.new_value AS text,
    if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS number,
    if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRY_CAST(text AS DATE), NULL) AS day
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM (SELECT DISTINCT * FROM row_edits))
