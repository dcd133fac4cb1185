-- Each position's symbol and stored price in each section.
SELECT row_id, portfolio_id, row_pos, section_no, section_key,
    [symbol, sc_symbol, sp_symbol, lc_symbol, lp_symbol][section_no] AS symbol,
    [last_price, sc_current_ask, sp_current_ask, lc_contract_value, lp_contract_value][section_no] AS stored
FROM clean_snapshot JOIN section_list ON true
