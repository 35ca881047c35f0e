-- Lines beyond the first of each set of copies, per store and day.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY state, store_id, company_id, insights_product_key, customer_key, receipt_id,
                     base_price, discount, is_delivery, exclude_from_insights, transaction_date_local
    ) AS copy_number
    FROM product_sales
)
SELECT store_id, transaction_date_local::DATE AS sale_date, count(*) AS line_count,
       count(*) FILTER (copy_number > 1) AS surplus_lines, surplus_lines / line_count AS surplus_share,
       coalesce(sum(base_price - discount) FILTER (copy_number > 1), 0) AS surplus_sales,
       max(copy_number) AS max_copies
FROM numbered
GROUP BY store_id, sale_date
HAVING max_copies > 1
