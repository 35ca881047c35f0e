-- Brands whose earliest link in a category, at a known store, dates from the last week.
SELECT products.category, maker.name AS brand,
       min(item.link_date) FILTER (item.store_id IN (SELECT store_id FROM stores)) AS link_dt,
       string_agg(item.imported_product_id::VARCHAR, ', ' ORDER BY item.imported_product_id) AS variations
FROM imported_products AS item
JOIN products USING (product_id)
JOIN dim_brand AS maker USING (brand_id)
WHERE products.category IS NOT NULL AND maker.name IS NOT NULL
GROUP BY products.category, maker.name
HAVING link_dt >= TIMESTAMP '2024-06-24'
