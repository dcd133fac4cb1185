SELECT held_ticker AS ticker, sc_exp_date, count(DISTINCT portfolio_id) AS portfolios, sum(sc_qty)::BIGINT AS contracts,
    coalesce(sum(sc_qty) FILTER (sc_intrinsic_value > 0), 0)::BIGINT AS contracts_in_money,
    sum(sc_strike_price::DECIMAL(38, 3) * sc_qty * 100) AS strike_value,
    (sum(sum(sc_qty)) OVER (PARTITION BY held_ticker ORDER BY sc_exp_date))::BIGINT AS contracts_to_date
FROM clean_snapshot
WHERE symbol IS NOT NULL AND sc_exp_date >= DATE '2026-06-19' AND sc_qty > 0 AND sc_strike_price IS NOT NULL
GROUP BY held_ticker, sc_exp_date
