-- The ledger with blank number cells as null.
SELECT * REPLACE (
    if(isfinite(entry_und_price), entry_und_price, NULL) AS entry_und_price,
    if(isfinite(exit_und_price), exit_und_price, NULL) AS exit_und_price)
FROM trade_legs
