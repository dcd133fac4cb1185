SELECT s.row_id, s.portfolio_id, symbol, sc_symbol,
    CASE WHEN is_valid IS NULL THEN ['missing'] WHEN NOT is_valid THEN ['unparseable']
        ELSE list_where(['underlying', 'expiry', 'right', 'strike'], [underlying <> replace(held_ticker, '.', ''),
            expiry <> sc_exp_date, option_right <> 'C', strike <> sc_strike_price]) END AS problems
FROM (
    SELECT * FROM clean_snapshot
    WHERE symbol IS NOT NULL AND sc_exp_date IS NOT NULL AND sc_strike_price IS NOT NULL) s
LEFT JOIN option_legs l ON l.row_id = s.row_id AND section_key = 'short_calls'
WHERE len(problems) > 0
