-- Brands whose earliest link on a store's menu dates from the last week.
SELECT item.store_id, maker.name AS brand, min(item.link_date) AS link_dt
FROM imported_products AS item
JOIN products USING (product_id)
JOIN dim_brand AS maker USING (brand_id)
WHERE item.store_id IS NOT NULL AND maker.name IS NOT NULL
GROUP BY item.store_id, maker.name
HAVING link_dt >= TIMESTAMP '2024-06-24'
