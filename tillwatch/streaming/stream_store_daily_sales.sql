-- Lines and net sales per store and day.
SELECT store_id, sale_date, count(*) AS line_count, count(*) FILTER (is_delivery = 1) AS delivery_lines,
       count(*) FILTER (loaded_at > transaction_date_local + INTERVAL 48 HOUR) AS late_lines, sum(net) AS net_sales
FROM (${described_lines})
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, sale_date
