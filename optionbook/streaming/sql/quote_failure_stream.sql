SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS period_start, count(*) AS requests,
    count(fetch_error) AS request_errors, count(*) - count(fetch_error) - count(price) AS unpriced,
    count(price) / count(*) AS success_rate, 2 * count(price) < count(*) AS is_outage
FROM quote_prices
GROUP BY period_start
