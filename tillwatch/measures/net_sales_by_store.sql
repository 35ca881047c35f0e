-- Lines and net sales per store.
SELECT store_id, count(*) AS line_count, sum(base_price - discount) AS net_sales
FROM product_sales
WHERE store_id IS NOT NULL
GROUP BY store_id
