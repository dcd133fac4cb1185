WITH RECURSIVE calls AS (
    SELECT * FROM trade_legs
    WHERE position_code = 'SC' AND symbol IS NOT NULL AND trade_no IS NOT NULL AND entry_fill_time IS NOT NULL),
links AS (
    SELECT c.leg_id, c.entry_fill_time, first(p.leg_id ORDER BY p.row_pos, p.leg_id) AS parent_leg_id
    FROM calls c
    LEFT JOIN calls p ON p.portfolio_id = c.portfolio_id AND p.symbol = c.symbol AND p.trade_no = c.trade_no
        AND p.is_closed = 'Y' AND p.exit_fill_time = c.entry_fill_time AND p.entry_fill_time < c.entry_fill_time
    GROUP BY ALL),
series AS (
    SELECT leg_id, parent_leg_id, leg_id AS first_leg_id, 0::BIGINT AS rolls, entry_fill_time AS started_at
    FROM links WHERE parent_leg_id IS NULL
    UNION ALL
    SELECT l.leg_id, l.parent_leg_id, first_leg_id, rolls + 1, started_at
    FROM series s JOIN links l ON l.parent_leg_id = s.leg_id)
SELECT * FROM series
