SELECT leg_id, coalesce(tokens[place]::DOUBLE, 0) AS premium,
    coalesce(place > 1 AND tokens[place - 1] = '@', false) AS follows_at
FROM entry_tokens
