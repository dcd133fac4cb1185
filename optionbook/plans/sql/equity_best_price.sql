SELECT ticker, quote_id, price, price_field
FROM quote_prices
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, quote_id DESC) = 1
