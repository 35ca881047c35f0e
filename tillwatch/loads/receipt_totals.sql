-- One row per store and receipt.
SELECT store_id, receipt_id, min(transaction_date_local) AS sold_at, count(*) AS line_count,
       count(DISTINCT insights_product_key) AS product_count, sum(net) AS net_sales,
       sum(discount) FILTER (net IS NOT NULL) AS total_discount,
       count(*) FILTER (is_delivery = 1) > 0 AS has_delivery, bool_or(described) AS has_demographics
FROM (${described_lines})
WHERE store_id IS NOT NULL AND receipt_id IS NOT NULL
GROUP BY store_id, receipt_id
