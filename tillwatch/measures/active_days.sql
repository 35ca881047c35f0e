-- The days on which each store sold.
SELECT store_id, count(DISTINCT sale_date) AS active_days, min(sale_date) AS first_day, max(sale_date) AS last_day
FROM (${described_lines})
WHERE store_id IS NOT NULL
GROUP BY store_id
