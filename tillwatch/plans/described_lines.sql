-- Every receipt line with its net amount, its day and week, and what is known of its product and its buyer.
SELECT *, base_price - discount AS net,
       transaction_date_local::DATE AS sale_date,
       date_trunc('week', transaction_date_local)::DATE AS week_start,
       coalesce(gender IN ('M', 'F') AND dob IS NOT NULL, false) AS described
FROM product_sales LEFT JOIN dim_product USING (insights_product_key) LEFT JOIN customers USING (customer_key)
