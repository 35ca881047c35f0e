-- Receipt lines per day and outcome of the load.
SELECT transaction_date_local::DATE AS sale_date,
       CASE WHEN transaction_date_local IS NULL THEN 'no_time'
            WHEN state IS NULL THEN 'no_state'
            WHEN (store_id IN (SELECT store_id FROM stores)) IS NOT TRUE THEN 'no_store'
            WHEN (insights_product_key IN (SELECT insights_product_key FROM dim_product)) IS NOT TRUE THEN 'no_product'
            WHEN base_price - discount IS NULL THEN 'no_amount'
            ELSE 'accepted' END AS outcome,
       count(*) AS line_count, sum(base_price - discount) AS net_sales
FROM product_sales
GROUP BY sale_date, outcome
