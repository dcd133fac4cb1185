-- The snapshot with blank number cells as null.
SELECT * REPLACE (
    if(isfinite(last_price), last_price, NULL) AS last_price,
    if(isfinite(sc_book_price), sc_book_price, NULL) AS sc_book_price,
    if(isfinite(sc_fill_delta), sc_fill_delta, NULL) AS sc_fill_delta,
    if(isfinite(sc_current_ask), sc_current_ask, NULL) AS sc_current_ask,
    if(isfinite(sc_current_delta), sc_current_delta, NULL) AS sc_current_delta,
    if(isfinite(sc_buy_back_cutoff), sc_buy_back_cutoff, NULL) AS sc_buy_back_cutoff,
    if(isfinite(sc_intrinsic_value), sc_intrinsic_value, NULL) AS sc_intrinsic_value,
    if(isfinite(sp_current_ask), sp_current_ask, NULL) AS sp_current_ask,
    if(isfinite(lc_contract_value), lc_contract_value, NULL) AS lc_contract_value,
    if(isfinite(lp_contract_value), lp_contract_value, NULL) AS lp_contract_value),
    string_split(symbol, '_')[1] AS held_ticker
FROM snapshot_rows
