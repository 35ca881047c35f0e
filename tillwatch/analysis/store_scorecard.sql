-- Every store's measures over the 30 days before the run date.
SELECT state, store_id, sum(net) AS net_sales, count(DISTINCT receipt_id) AS receipts,
       count(DISTINCT sale_date) AS active_days, net_sales::DOUBLE / active_days AS avg_daily_sales,
       net_sales::DOUBLE / nullif(sum(net_sales) OVER (PARTITION BY state), 0) AS state_share,
       count(DISTINCT receipt_id) FILTER (is_delivery = 1) / nullif(receipts, 0) AS delivery_share,
       count(DISTINCT receipt_id) FILTER (described) / nullif(receipts, 0) AS demo_share,
       rank() OVER (PARTITION BY state ORDER BY net_sales DESC NULLS LAST)::INT AS state_rank
FROM (${described_lines})
WHERE sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND state IS NOT NULL AND store_id IS NOT NULL
GROUP BY state, store_id
