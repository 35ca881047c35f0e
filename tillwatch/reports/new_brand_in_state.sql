-- Brands whose earliest link in a state dates from the last week.
SELECT store.state, maker.name AS brand, min(item.link_date) AS link_dt,
       string_agg(item.imported_product_id::VARCHAR, ', ' ORDER BY item.imported_product_id) AS variations
FROM imported_products AS item
JOIN stores AS store USING (store_id)
JOIN products USING (product_id)
JOIN dim_brand AS maker USING (brand_id)
WHERE store.state IS NOT NULL AND maker.name IS NOT NULL
GROUP BY store.state, maker.name
HAVING link_dt >= TIMESTAMP '2024-06-24'
