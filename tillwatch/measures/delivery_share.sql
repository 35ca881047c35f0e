-- The part of each store's receipts that was delivered.
SELECT store_id, count(DISTINCT receipt_id) AS receipts,
       count(DISTINCT receipt_id) FILTER (is_delivery = 1) / nullif(receipts, 0) AS delivery_share
FROM product_sales
WHERE store_id IS NOT NULL
GROUP BY store_id
