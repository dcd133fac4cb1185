-- Three separate close-outs, each stepping through a campaign's positions with a list of the legs taken.
WITH RECURSIVE due AS (
    SELECT *, row_number() OVER (PARTITION BY job, portfolio_id, ticker, trade_no ORDER BY row_pos, row_id) AS turn
    FROM (
        SELECT *, if(sc_intrinsic_value = 0, 'expired', 'assigned') AS job, last_price AS und_price
        FROM keyed_positions WHERE sc_dte <= 0 AND sc_intrinsic_value >= 0
        UNION ALL
        SELECT k.*, 'expiry_day', coalesce(price, last_price) AS und_price
        FROM keyed_positions k LEFT JOIN equity_price_run USING (row_id)
        WHERE sc_exp_date <= DATE '2026-06-19' AND sc_strike_price IS NOT NULL AND und_price IS NOT NULL)),
campaigns AS (
    SELECT portfolio_id, ticker, trade_no, list(struct_pack(leg_id, leg_pos, exp_date, strike_price, premium)) AS calls
    FROM open_calls GROUP BY ALL),
steps AS (
    SELECT job, portfolio_id, ticker, trade_no, 0::BIGINT AS turn, NULL::BIGINT AS row_id, '' AS status,
        NULL::BIGINT AS leg_id, coalesce(calls, []) AS free
    FROM due LEFT JOIN campaigns USING (portfolio_id, ticker, trade_no)
    WHERE turn = 1 AND key_status = 'ok'
    UNION ALL
    SELECT job, portfolio_id, ticker, trade_no, turn, row_id, verdict, winner,
        list_filter(free, lambda leg: leg.leg_id IS DISTINCT FROM winner)
    FROM (
        SELECT *, if(verdict = 'closed', list_min(list_transform(fitting, lambda leg: {
            gap: coalesce(abs(leg.premium - sc_book_price), 0), pos: leg.leg_pos, id: leg.leg_id})).id, NULL) AS winner
        FROM (
            SELECT *, CASE WHEN sc_exp_date IS NULL THEN 'no_contract' WHEN len(free) = 0 THEN 'no_open_leg'
                WHEN NOT has_tranche THEN if(len(free) > 1, 'ambiguous', 'closed')
                WHEN len(list_filter(free, lambda leg: leg.exp_date = sc_exp_date)) = 0 THEN 'no_expiry_match'
                WHEN len(fitting) = 0 THEN 'no_strike_match'
                WHEN len(fitting) > 1 AND sc_book_price IS NULL THEN 'no_premium' ELSE 'closed' END AS verdict
            FROM (
                SELECT d.*, free, list_filter(free, lambda leg:
                    NOT has_tranche OR leg.exp_date = sc_exp_date AND leg.strike_price = sc_strike_price) AS fitting
                FROM steps s JOIN due d USING (job, portfolio_id, ticker, trade_no)
                WHERE d.turn = s.turn + 1))))
SELECT job, row_id, d.portfolio_id, row_pos, d.ticker, d.trade_no, und_price, sc_strike_price, leg_id,
    timezone('America/New_York', sc_exp_date + TIME '16:00') AS closed_at,
    coalesce(status, if(key_status <> 'bad_symbol' AND sc_exp_date IS NULL, 'no_contract', key_status)) AS status
FROM due d LEFT JOIN steps USING (job, row_id)
