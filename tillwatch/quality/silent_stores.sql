-- Active stores without a line in the current week.
SELECT store_id, if(max(sale_date) IS NULL, 'never_sold', 'stopped') AS status,
       max(transaction_date_local) AS last_sale_at, (DATE '2024-07-01' - max(sale_date))::INT AS days_silent,
       coalesce(sum(net) FILTER (week_start = DATE '2024-06-17'), 0) AS prior_week_sales
FROM (SELECT DISTINCT store_id FROM stores WHERE active = 1) LEFT JOIN (${described_lines}) USING (store_id)
GROUP BY store_id
HAVING count(*) FILTER (sale_date >= DATE '2024-06-24') = 0
