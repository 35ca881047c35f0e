-- Stores whose first line of an alerted brand in the two weeks falls in the current one.
SELECT state, brand, store_id, sum(base_price - discount) AS new_sales
FROM product_sales
JOIN dim_product USING (insights_product_key)
SEMI JOIN (${fired_alert_rules}) USING (state, category, brand)
WHERE exclude_from_insights <> 1 AND store_id IS NOT NULL AND transaction_date_local >= TIMESTAMP '2024-06-17'
GROUP BY ALL
HAVING min(transaction_date_local) >= TIMESTAMP '2024-06-24'
