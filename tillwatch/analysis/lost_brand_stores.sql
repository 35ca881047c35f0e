-- Stores whose last line of an alerted brand in the two weeks falls in the prior one.
SELECT state, brand, store_id, sum(net) AS lost_sales,
       store_id IN (
           SELECT store_id FROM product_sales
           WHERE store_id IS NOT NULL AND transaction_date_local >= TIMESTAMP '2024-06-24'
       ) AS store_reporting
FROM (${branded_lines}) SEMI JOIN (${fired_alert_rules}) USING (state, category, brand)
WHERE sale_date >= DATE '2024-06-17'
GROUP BY state, brand, store_id
HAVING max(sale_date) < DATE '2024-06-24'
